-- The next hour and the same hour tomorrow by persistence, the usual change and the month-by-hour mean.
-- uses: hourly_targets
WITH dated AS (
    SELECT *, month(obs_time) AS month, hour(obs_time) AS hour, (hour(obs_time) + 1) % 24 AS next_hour
    FROM hourly_targets
), changes AS (
    SELECT station_id, hour, avg(target_1 - temp) AS change FROM dated WHERE split = 'train' GROUP BY ALL
), usual AS (
    SELECT station_id, month, hour, avg(temp) AS climatology_24 FROM dated WHERE split = 'train' GROUP BY ALL
)
SELECT
    station_id,
    obs_time,
    target_1,
    target_24,
    temp AS persistence_24,
    temp + change AS delta_1,
    climatology_1,
    climatology_24
FROM dated
LEFT JOIN changes USING (station_id, hour)
LEFT JOIN usual USING (station_id, month, hour)
LEFT JOIN usual AS later(station_id, month, next_hour, climatology_1) USING (station_id, month, next_hour)
WHERE split = 'test'
