-- Three-hour mean temperatures with eight regressors.
-- uses: three_hour_buckets
WITH regressors AS (
    SELECT
        b.station_id, b.obs_time, b.temp, b.doy_sin, b.doy_cos, b.climatology,
        one.pres AS pres_lag_1,
        one.rhum AS rhum_lag_1,
        one.cldc AS cldc_lag_1,
        one.pres - two.pres AS pres_trend,
        one.temp - (100 - one.rhum) / 5 AS dew_point_lag_1
    FROM three_hour_buckets AS b
    JOIN three_hour_buckets AS one ON one.station_id = b.station_id AND one.obs_time = b.obs_time - INTERVAL 3 HOUR
    JOIN three_hour_buckets AS two ON two.station_id = b.station_id AND two.obs_time = b.obs_time - INTERVAL 6 HOUR
)
SELECT * FROM regressors WHERE COLUMNS(*) IS NOT NULL
