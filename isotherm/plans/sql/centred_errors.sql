-- Each forecast error with its place in time, and its series' size, mean and deviation.
-- uses: forecast_errors
SELECT
    model,
    station_id,
    obs_time,
    error,
    row_number() OVER (series ORDER BY obs_time) AS place,
    count(*) OVER series AS n,
    avg(error) OVER series AS mean_error,
    stddev_pop(error) OVER series AS deviation,
    error - mean_error AS centred
FROM forecast_errors
WINDOW series AS (PARTITION BY model, station_id)
