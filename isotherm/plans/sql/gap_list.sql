-- Every break of more than an hour.
SELECT
    station_id,
    lag(obs_time) OVER (PARTITION BY station_id ORDER BY obs_time) AS gap_start,
    obs_time AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds
FROM (SELECT DISTINCT station_id, obs_time FROM hourly_readings)
QUALIFY gap_seconds > 3600
