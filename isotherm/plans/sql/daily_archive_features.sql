-- The daily archive beside tomorrow's day and night mean.
-- uses: first_daily_readings, next_day_targets
SELECT * FROM first_daily_readings JOIN next_day_targets USING (station_id, obs_date)
