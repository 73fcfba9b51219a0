-- The mean temperature for each month and hour.
-- uses: first_hourly_readings
SELECT
    station_id,
    month(obs_time)::INT AS month,
    hour(obs_time)::INT AS hour,
    CASE
        WHEN month(obs_time) BETWEEN 3 AND 5 THEN 'spring'
        WHEN month(obs_time) BETWEEN 6 AND 8 THEN 'summer'
        WHEN month(obs_time) BETWEEN 9 AND 11 THEN 'autumn'
        ELSE 'winter'
    END AS season,
    count(temp) AS n,
    avg(temp) AS temp_mean
FROM first_hourly_readings
GROUP BY ALL
