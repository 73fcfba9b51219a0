-- Wet days and days without a rain record, by year and by era.
-- uses: first_daily_readings
WITH spanned AS (
    SELECT *, year(obs_date)::VARCHAR AS span FROM first_daily_readings
    UNION ALL
    SELECT *, '2019-2022' FROM first_daily_readings WHERE year(obs_date) BETWEEN 2019 AND 2022
    UNION ALL
    SELECT *, '2023-2025' FROM first_daily_readings WHERE year(obs_date) BETWEEN 2023 AND 2025
)
SELECT
    station_id,
    span,
    count(*) AS n_days,
    100 * count(*) FILTER (prcp > 0) / count(*) AS wet_pct,
    100 * count(*) FILTER (prcp IS NULL) / count(*) AS null_pct
FROM spanned
GROUP BY station_id, span
