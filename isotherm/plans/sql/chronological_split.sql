-- Each station's times, split by row count and by period.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY station_id ORDER BY obs_time) AS row_no,
        count(*) OVER (PARTITION BY station_id) - 8760 AS training_rows
    FROM (SELECT DISTINCT station_id, obs_time FROM hourly_readings)
)
SELECT
    station_id,
    obs_time,
    row_no,
    CASE
        WHEN row_no > training_rows THEN 'test'
        WHEN row_no <= 9 * training_rows // 10 THEN 'fit'
        ELSE 'validate'
    END AS by_rows,
    CASE
        WHEN obs_time > max(obs_time) OVER (PARTITION BY station_id) - INTERVAL 365 DAY THEN 'test'
        ELSE 'train'
    END AS by_period
FROM numbered
