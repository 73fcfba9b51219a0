-- Each date's day mean, and its night mean under three definitions.
-- uses: first_hourly_readings
WITH dark AS (
    SELECT * FROM first_hourly_readings WHERE hour(obs_time) NOT BETWEEN 6 AND 17
), assigned AS (
    SELECT station_id, obs_time::DATE AS obs_date, 'day' AS kind, temp
    FROM first_hourly_readings
    WHERE hour(obs_time) BETWEEN 6 AND 17
    UNION ALL
    SELECT station_id, (obs_time - INTERVAL 6 HOUR)::DATE, 'following', temp FROM dark
    UNION ALL
    SELECT station_id, (obs_time + INTERVAL 6 HOUR)::DATE, 'preceding', temp FROM dark
    UNION ALL
    SELECT station_id, obs_time::DATE, 'calendar', temp FROM dark
)
SELECT
    station_id,
    obs_date,
    avg(temp) FILTER (kind = 'day') AS temp_day,
    avg(temp) FILTER (kind = 'following') AS night_following,
    avg(temp) FILTER (kind = 'preceding') AS night_preceding,
    avg(temp) FILTER (kind = 'calendar') AS night_calendar
FROM assigned
WHERE temp IS NOT NULL
GROUP BY station_id, obs_date
