-- Three-hour mean temperatures with the weather at the cut-off before their day or night.
-- uses: three_hour_buckets
WITH timed AS (
    SELECT
        *,
        obs_time::DATE + CASE
            WHEN hour(obs_time) < 6 THEN INTERVAL (-9) HOUR
            WHEN hour(obs_time) < 18 THEN INTERVAL 3 HOUR
            ELSE INTERVAL 15 HOUR
        END AS cutoff_time
    FROM three_hour_buckets
), frozen AS (
    SELECT b.*, c.pres AS frozen_pres, c.temp - (100 - c.rhum) / 5 AS dew_point
    FROM timed AS b JOIN three_hour_buckets AS c ON c.station_id = b.station_id AND c.obs_time = b.cutoff_time
), regressors AS (
    SELECT
        b.station_id, b.obs_time, b.cutoff_time, b.temp, b.doy_sin, b.doy_cos, b.climatology,
        b.frozen_pres - earlier.frozen_pres AS pres_trend,
        b.dew_point
    FROM frozen AS b
    JOIN frozen AS earlier ON earlier.station_id = b.station_id AND earlier.obs_time = b.obs_time - INTERVAL 3 HOUR
)
SELECT * FROM regressors WHERE COLUMNS(*) IS NOT NULL
