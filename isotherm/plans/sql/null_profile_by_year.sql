-- How much of each measure is missing in each year.
-- uses: measure_values
SELECT
    grain,
    station_id,
    year(obs_time)::INT AS year,
    measure,
    count(*) AS n_rows,
    count(*) - count(reading) AS n_null,
    100 * n_null / n_rows AS null_pct
FROM measure_values
GROUP BY grain, station_id, year, measure
