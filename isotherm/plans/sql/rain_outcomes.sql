-- Every current rain forecast, and whether its day was wet.
-- uses: first_daily_readings
WITH latest AS (
    SELECT * FROM rain_forecasts
    QUALIFY row_number() OVER (PARTITION BY model, station_id, obs_date ORDER BY forecast_id DESC) = 1
)
SELECT model, station_id, probability, prcp > 0 AS wet
FROM latest JOIN first_daily_readings USING (station_id, obs_date)
WHERE isfinite(probability + prcp)
