-- Each hourly temperature with its lags, rolling statistics and the daily archive's mean.
-- uses: whole_hours, first_daily_readings
WITH days AS (
    SELECT station_id, obs_date, temp AS temp_daily FROM first_daily_readings
)
SELECT
    station_id,
    obs_time,
    hour(obs_time)::INT AS hour,
    ['Night', 'Morning', 'Day', 'Evening'][hour(obs_time) // 6 + 1] AS time_of_day,
    temp,
    lag(temp, 1) OVER series AS temp_lag_1,
    lag(temp, 2) OVER series AS temp_lag_2,
    lag(temp, 24) OVER series AS temp_lag_24,
    CASE WHEN count(temp) OVER last_3 = 3 THEN avg(temp) OVER last_3 END AS temp_mean_3,
    CASE WHEN count(temp) OVER last_3 = 3 THEN stddev_samp(temp) OVER last_3 END AS temp_std_3,
    CASE WHEN count(temp) OVER last_6 = 6 THEN avg(temp) OVER last_6 END AS temp_mean_6,
    CASE WHEN count(temp) OVER last_6 = 6 THEN stddev_samp(temp) OVER last_6 END AS temp_std_6,
    temp_daily,
    lead(temp, 24) OVER series AS target
FROM (SELECT *, obs_time::DATE AS obs_date FROM whole_hours) LEFT JOIN days USING (station_id, obs_date)
WINDOW
    series AS (PARTITION BY station_id ORDER BY obs_time),
    last_3 AS (PARTITION BY station_id ORDER BY obs_time ROWS 2 PRECEDING),
    last_6 AS (PARTITION BY station_id ORDER BY obs_time ROWS 5 PRECEDING)
