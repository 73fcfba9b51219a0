-- Each day's temperature less the mean for its day of the year.
-- uses: first_daily_readings
SELECT
    station_id,
    obs_date,
    temp,
    avg(temp) OVER (PARTITION BY station_id, dayofyear(obs_date)) AS temp_mean,
    temp - temp_mean AS anomaly
FROM first_daily_readings
