-- Each provider's scores at each station.
-- uses: forecast_errors
SELECT
    model,
    station_id,
    coalesce(period, 'all') AS period,
    count(*) AS n,
    sqrt(avg((actual - prediction) ^ 2)) AS rmse,
    avg(abs(actual - prediction)) AS mae,
    CASE WHEN var_pop(actual) >= 1e-12 THEN 1 - avg((actual - prediction) ^ 2) / var_pop(actual) END AS r2
FROM forecast_errors AS e
GROUP BY model, station_id, ROLLUP (e.period)
