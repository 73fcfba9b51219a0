-- Each provider's mean absolute error by month and period, and by hour of issue.
-- uses: forecast_errors
SELECT model, period || '_month' AS dimension, month(obs_time)::INT AS slot, count(*) AS n, avg(abs_error) AS mae
FROM forecast_errors
GROUP BY ALL
UNION ALL
SELECT model, 'issue_hour', hour(issued_at)::INT, count(*), avg(abs_error) FROM forecast_errors GROUP BY ALL
