-- Three-hour buckets over each station's whole span.
-- uses: first_hourly_readings
WITH bucketed AS (
    SELECT *, time_bucket(INTERVAL 3 HOUR, obs_time) AS bucket_start FROM first_hourly_readings
), grid AS (
    SELECT station_id, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 3 HOUR)) AS bucket_start
    FROM bucketed
    GROUP BY station_id
)
SELECT
    station_id,
    bucket_start,
    count(obs_time) AS n_readings,
    avg(temp) AS temp,
    avg(rhum) AS rhum,
    avg(wspd) AS wspd,
    avg(pres) AS pres,
    avg(cldc) AS cldc,
    coalesce(sum(prcp), 0) AS prcp_sum
FROM grid LEFT JOIN bucketed USING (station_id, bucket_start)
GROUP BY station_id, bucket_start
