-- Every current temperature forecast beside its observation.
-- uses: first_hourly_readings
WITH latest AS (
    SELECT * FROM temp_forecasts
    QUALIFY row_number() OVER (PARTITION BY model, station_id, obs_time ORDER BY forecast_id DESC) = 1
)
SELECT
    model,
    station_id,
    obs_time,
    issued_at,
    CASE WHEN hour(obs_time) BETWEEN 6 AND 17 THEN 'day' ELSE 'night' END AS period,
    temp AS actual,
    prediction,
    temp - prediction AS error,
    abs(temp - prediction) AS abs_error
FROM latest JOIN first_hourly_readings USING (station_id, obs_time)
WHERE isfinite(temp - prediction)
