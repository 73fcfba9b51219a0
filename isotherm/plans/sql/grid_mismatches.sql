-- The times that only a station's grid has, and those that only its readings have.
WITH seen AS (
    SELECT station_id, obs_time FROM hourly_readings
), grid AS (
    SELECT station_id, unnest(generate_series(min(obs_time), max(obs_time), INTERVAL 1 HOUR)) AS obs_time
    FROM seen
    GROUP BY station_id
)
SELECT *, 'missing' AS kind FROM (FROM grid EXCEPT FROM seen)
UNION ALL
SELECT *, 'off_grid' FROM (FROM seen EXCEPT FROM grid)
