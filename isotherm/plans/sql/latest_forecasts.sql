-- The last 120 checked forecasts of each series.
-- uses: forecast_errors
SELECT model, station_id, obs_time, actual, prediction
FROM forecast_errors
QUALIFY row_number() OVER (PARTITION BY model, station_id ORDER BY obs_time DESC) <= 120
