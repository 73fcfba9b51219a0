-- Tomorrow's day and night means under today's date.
-- uses: day_night_dates
SELECT station_id, obs_date - 1 AS obs_date, temp_day AS target_temp_day, temp_night AS target_temp_night
FROM day_night_dates
