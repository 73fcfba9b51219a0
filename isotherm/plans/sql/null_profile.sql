-- How much of each measure is missing, and when it was first recorded.
-- uses: measure_values
SELECT
    grain,
    station_id,
    measure,
    count(*) AS n_rows,
    count(*) - count(reading) AS n_null,
    100 * n_null / n_rows AS null_pct,
    min(obs_time) FILTER (reading IS NOT NULL) AS first_valid
FROM measure_values
GROUP BY grain, station_id, measure
