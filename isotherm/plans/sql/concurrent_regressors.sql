-- An unbroken three-hour series, filled forwards and then backwards, with 30 days held out.
-- uses: clean_hourly_history
WITH buckets AS (
    SELECT
        station_id,
        time_bucket(INTERVAL 3 HOUR, obs_time) AS obs_time,
        avg(temp) AS temp, avg(rhum) AS rhum, avg(wspd) AS wspd, avg(pres) AS pres
    FROM clean_hourly_history
    GROUP BY ALL
), grid AS (
    SELECT station_id, unnest(generate_series(min(obs_time), max(obs_time), INTERVAL 3 HOUR)) AS obs_time
    FROM buckets
    GROUP BY station_id
)
SELECT
    station_id,
    obs_time,
    coalesce(last_value(temp IGNORE NULLS) OVER behind, last_value(temp IGNORE NULLS) OVER ahead) AS temp,
    coalesce(last_value(rhum IGNORE NULLS) OVER behind, last_value(rhum IGNORE NULLS) OVER ahead) AS rhum,
    coalesce(last_value(wspd IGNORE NULLS) OVER behind, last_value(wspd IGNORE NULLS) OVER ahead) AS wspd,
    coalesce(last_value(pres IGNORE NULLS) OVER behind, last_value(pres IGNORE NULLS) OVER ahead) AS pres,
    CASE
        WHEN obs_time > max(obs_time) OVER (PARTITION BY station_id) - INTERVAL 30 DAY THEN 'test'
        ELSE 'train'
    END AS split
FROM grid LEFT JOIN buckets USING (station_id, obs_time)
WINDOW
    behind AS (PARTITION BY station_id ORDER BY obs_time),
    ahead AS (PARTITION BY station_id ORDER BY obs_time DESC)
