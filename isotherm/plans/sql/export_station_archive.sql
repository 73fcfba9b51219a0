-- What each exported station's CSV must hold.
WITH wanted AS (
    SELECT station_id, station_name, 'hourly' AS grain, '.csv' AS ending
    FROM stations
    WHERE is_main OR station_id IN (SELECT unnest([west_id, east_id, north_id, south_id]) FROM stations WHERE is_main)
    UNION ALL
    SELECT station_id, station_name, 'daily', '_daily.csv' FROM stations WHERE is_main
), archived AS (
    SELECT station_id, 'hourly' AS grain, obs_time, temp FROM hourly_readings
    UNION ALL
    SELECT station_id, 'daily', obs_date::TIMESTAMP, temp FROM daily_readings
)
SELECT
    station_id,
    grain,
    lower(coalesce(station_name, station_id)) || ending AS file_name,
    count(obs_time) AS n_rows,
    min(obs_time) AS first_time,
    max(obs_time) AS last_time,
    avg(temp) FILTER (NOT isnan(temp)) AS temp_mean
FROM wanted
LEFT JOIN (FROM archived WHERE obs_time BETWEEN '2015-01-01' AND '2025-12-31') USING (station_id, grain)
GROUP BY ALL
