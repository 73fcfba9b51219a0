-- Each station's span and its departures from a regular grid, in both archives.
WITH times AS (
    SELECT 'hourly' AS grain, 3600 AS step, station_id, obs_time, count(*) AS copies FROM hourly_readings GROUP BY ALL
    UNION ALL
    SELECT 'daily', 86400, station_id, obs_date::TIMESTAMP, count(*) FROM daily_readings GROUP BY ALL
), placed AS (
    SELECT
        *,
        date_diff('second', first_value(obs_time) OVER series, obs_time) AS elapsed,
        date_diff('second', lag(obs_time) OVER series, obs_time) AS distance
    FROM times
    WINDOW series AS (PARTITION BY grain, station_id ORDER BY obs_time)
)
SELECT
    grain,
    station_id,
    min(obs_time) AS first_time,
    max(obs_time) AS last_time,
    sum(copies)::BIGINT AS n_rows,
    count(*) AS n_times,
    max(elapsed // step) + 1 - count(*) FILTER (elapsed % step = 0) AS missing_steps,
    count(*) FILTER (elapsed % step <> 0) AS off_grid,
    coalesce(max(distance) FILTER (distance > step), 0) AS longest_gap_seconds
FROM placed
GROUP BY grain, station_id
