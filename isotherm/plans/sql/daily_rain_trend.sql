-- Rain per date and its centred 30-day mean.
-- uses: first_hourly_readings
WITH days AS (
    SELECT station_id, obs_time::DATE AS obs_date, sum(prcp) AS rain
    FROM first_hourly_readings
    WHERE obs_time >= '2022-05-26'
    GROUP BY ALL
), grid AS (
    SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM days
    GROUP BY station_id
)
SELECT
    station_id,
    obs_date,
    coalesce(rain, 0) AS prcp_sum,
    CASE WHEN count(*) OVER around = 30 THEN avg(coalesce(rain, 0)) OVER around END AS centred_30
FROM grid LEFT JOIN days USING (station_id, obs_date)
WINDOW around AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
