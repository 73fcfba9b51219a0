-- Each provider's errors on the winter nights that all providers forecast.
-- uses: forecast_errors
WITH judged AS (
    SELECT * FROM forecast_errors WHERE month(obs_time) IN (12, 1, 2) AND period = 'night'
), common AS (
    SELECT * FROM judged
    QUALIFY count(*) OVER (PARTITION BY station_id, obs_time) = (SELECT count(DISTINCT model) FROM judged)
)
SELECT model, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs_error) AS mae
FROM common
GROUP BY model
