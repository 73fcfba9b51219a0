-- The six-hour mean and deviation once every reading has arrived.
-- uses: whole_hours
SELECT station_id, obs_time, avg(temp) OVER six AS temp_mean_6, stddev_samp(temp) OVER six AS temp_std_6
FROM whole_hours
WINDOW six AS (PARTITION BY station_id ORDER BY obs_time RANGE INTERVAL 5 HOUR PRECEDING)
QUALIFY count(temp) OVER six = 6
