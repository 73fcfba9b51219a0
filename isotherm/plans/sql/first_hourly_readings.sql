-- The first arrival for each station and time, with NaN as null.
SELECT
    station_id,
    obs_time,
    seq,
    count(DISTINCT seq) OVER (PARTITION BY station_id, obs_time) AS n_versions,
    CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (seq, station_id, obs_time)))
        THEN COLUMNS(* EXCLUDE (seq, station_id, obs_time)) END
FROM hourly_readings
QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY seq) = 1
