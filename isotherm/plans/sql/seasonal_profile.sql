-- The mean temperature on each day of the year.
-- uses: first_daily_readings
SELECT station_id, dayofyear(obs_date)::INT AS day_of_year, count(temp) AS n, avg(temp) AS temp_mean
FROM first_daily_readings
GROUP BY ALL
