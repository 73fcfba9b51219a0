-- The archive in which the latest download of each station and time has replaced the first arrival.
-- uses: first_hourly_readings
WITH winners AS (
    SELECT
        station_id,
        obs_time,
        fetched_at,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (refetch_id, station_id, obs_time, fetched_at)))
            THEN COLUMNS(* EXCLUDE (refetch_id, station_id, obs_time, fetched_at)) END
    FROM hourly_refetches
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY fetched_at DESC, refetch_id DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * EXCLUDE (seq, n_versions) FROM first_hourly_readings ANTI JOIN winners USING (station_id, obs_time)
