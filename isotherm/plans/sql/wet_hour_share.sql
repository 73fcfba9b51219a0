-- Wet hours and hours without a rain record, by year.
-- uses: whole_hours
SELECT
    station_id,
    year(obs_time)::INT AS year,
    count(*) AS n_hours,
    100 * count(*) FILTER (prcp > 0) / count(*) AS wet_pct,
    100 * count(*) FILTER (prcp IS NULL) / count(*) AS null_pct
FROM whole_hours
GROUP BY ALL
