-- The scores of the three daily baselines.
-- uses: daily_baseline_forecasts
SELECT
    station_id,
    baseline,
    period,
    count(*) AS n,
    sqrt(avg((actual - prediction) ^ 2)) AS rmse,
    avg(abs(actual - prediction)) AS mae,
    CASE WHEN var_pop(actual) >= 1e-12 THEN 1 - avg((actual - prediction) ^ 2) / var_pop(actual) END AS r2
FROM daily_baseline_forecasts UNPIVOT (prediction FOR baseline IN (persistence, monthly, decomposition))
GROUP BY station_id, baseline, period
