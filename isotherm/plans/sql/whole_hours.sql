-- The first arrivals that lie exactly on an hour.
-- uses: first_hourly_readings
SELECT * EXCLUDE (seq, n_versions) FROM first_hourly_readings WHERE obs_time = date_trunc('hour', obs_time)
