-- The scores of each calendar date's day and night means.
-- uses: forecast_errors
WITH dates AS (
    SELECT model, station_id, period, obs_time::DATE AS obs_date, avg(actual) - avg(prediction) AS miss
    FROM forecast_errors
    GROUP BY ALL
)
SELECT model, station_id, period, count(*) AS n_dates, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae
FROM dates
GROUP BY ALL
