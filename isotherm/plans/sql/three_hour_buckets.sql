-- Three-hour means from 2023, with the mean temperature of earlier hours on the same day of the year.
-- uses: filled_hours
WITH hours AS (
    SELECT
        *,
        time_bucket(INTERVAL 3 HOUR, obs_time) AS bucket,
        avg(temp) OVER (
            PARTITION BY station_id, dayofyear(obs_time) ORDER BY obs_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS usual
    FROM filled_hours
)
SELECT
    station_id,
    bucket AS obs_time,
    avg(temp) AS temp, avg(pres) AS pres, avg(rhum) AS rhum, avg(cldc) AS cldc,
    sin(2 * pi() * dayofyear(bucket) / 365) AS doy_sin,
    cos(2 * pi() * dayofyear(bucket) / 365) AS doy_cos,
    avg(usual) AS climatology
FROM hours
WHERE usual IS NOT NULL AND bucket >= '2023-01-01'
GROUP BY station_id, bucket
