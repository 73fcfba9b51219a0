-- The dates within a station's span that the daily archive lacks.
SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
FROM daily_readings
GROUP BY station_id
EXCEPT
SELECT station_id, obs_date FROM daily_readings
