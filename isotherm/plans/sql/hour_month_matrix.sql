-- The mean temperature with a row per hour and a column per month.
-- uses: first_hourly_readings
SELECT
    station_id,
    hour(obs_time)::INT AS hour,
    avg(temp) FILTER (month(obs_time) = 1) AS month_1,
    avg(temp) FILTER (month(obs_time) = 2) AS month_2,
    avg(temp) FILTER (month(obs_time) = 3) AS month_3,
    avg(temp) FILTER (month(obs_time) = 4) AS month_4,
    avg(temp) FILTER (month(obs_time) = 5) AS month_5,
    avg(temp) FILTER (month(obs_time) = 6) AS month_6,
    avg(temp) FILTER (month(obs_time) = 7) AS month_7,
    avg(temp) FILTER (month(obs_time) = 8) AS month_8,
    avg(temp) FILTER (month(obs_time) = 9) AS month_9,
    avg(temp) FILTER (month(obs_time) = 10) AS month_10,
    avg(temp) FILTER (month(obs_time) = 11) AS month_11,
    avg(temp) FILTER (month(obs_time) = 12) AS month_12
FROM first_hourly_readings
WHERE temp IS NOT NULL
GROUP BY ALL
