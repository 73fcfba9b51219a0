-- The day mean and the following night's mean of each date that has both.
-- uses: filled_hours
SELECT
    station_id,
    (obs_time - INTERVAL 6 HOUR)::DATE AS obs_date,
    avg(temp) FILTER (hour(obs_time) BETWEEN 6 AND 17) AS temp_day,
    avg(temp) FILTER (hour(obs_time) NOT BETWEEN 6 AND 17) AS temp_night
FROM filled_hours
GROUP BY ALL
HAVING temp_day IS NOT NULL AND temp_night IS NOT NULL
