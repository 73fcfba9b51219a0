-- The first arrival for each station and date, with NaN as null.
SELECT
    station_id,
    obs_date,
    CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (seq, station_id, obs_date)))
        THEN COLUMNS(* EXCLUDE (seq, station_id, obs_date)) END
FROM daily_readings
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY seq) = 1
