-- Forty features over the rows that remain when each day is cut off after the snapshot hour.
-- uses: filled_hours
WITH labelled AS (
    SELECT
        *,
        avg(temp) OVER (PARTITION BY station_id ORDER BY obs_time ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS target
    FROM filled_hours
), remaining AS (
    SELECT *, 'day' AS period, 5 AS snapshot_hour FROM labelled WHERE hour(obs_time) <= 5
    UNION ALL
    SELECT *, 'night', 17 FROM labelled WHERE hour(obs_time) <= 17
)
SELECT
    station_id,
    obs_time::DATE AS obs_date,
    period,
    lag(temp, 0) OVER series AS temp_lag_0, lag(temp, 1) OVER series AS temp_lag_1,
    lag(temp, 3) OVER series AS temp_lag_3, lag(temp, 6) OVER series AS temp_lag_6,
    lag(temp, 12) OVER series AS temp_lag_12, lag(temp, 24) OVER series AS temp_lag_24,
    lag(pres, 0) OVER series AS pres_lag_0, lag(pres, 1) OVER series AS pres_lag_1,
    lag(pres, 3) OVER series AS pres_lag_3, lag(pres, 6) OVER series AS pres_lag_6,
    lag(pres, 12) OVER series AS pres_lag_12, lag(pres, 24) OVER series AS pres_lag_24,
    lag(rhum, 0) OVER series AS rhum_lag_0, lag(rhum, 1) OVER series AS rhum_lag_1,
    lag(rhum, 3) OVER series AS rhum_lag_3, lag(rhum, 6) OVER series AS rhum_lag_6,
    lag(rhum, 12) OVER series AS rhum_lag_12, lag(rhum, 24) OVER series AS rhum_lag_24,
    lag(wspd, 0) OVER series AS wspd_lag_0, lag(wspd, 1) OVER series AS wspd_lag_1,
    lag(wspd, 3) OVER series AS wspd_lag_3, lag(wspd, 6) OVER series AS wspd_lag_6,
    lag(wspd, 12) OVER series AS wspd_lag_12, lag(wspd, 24) OVER series AS wspd_lag_24,
    temp - lag(temp, 3) OVER series AS temp_trend_3,
    temp - lag(temp, 12) OVER series AS temp_trend_12,
    pres - lag(pres, 6) OVER series AS pres_trend_6,
    pres - lag(pres, 24) OVER series AS pres_trend_24,
    CASE WHEN count(temp) OVER prior_6 = 6 THEN avg(temp) OVER prior_6 END AS temp_mean_6,
    CASE WHEN count(temp) OVER prior_6 = 6 THEN stddev_samp(temp) OVER prior_6 END AS temp_std_6,
    CASE WHEN count(temp) OVER prior_24 = 24 THEN avg(temp) OVER prior_24 END AS temp_mean_24,
    CASE WHEN count(temp) OVER prior_24 = 24 THEN stddev_samp(temp) OVER prior_24 END AS temp_std_24,
    CASE WHEN count(pres) OVER prior_6 = 6 THEN avg(pres) OVER prior_6 END AS pres_mean_6,
    CASE WHEN count(pres) OVER prior_6 = 6 THEN stddev_samp(pres) OVER prior_6 END AS pres_std_6,
    CASE WHEN count(pres) OVER prior_24 = 24 THEN avg(pres) OVER prior_24 END AS pres_mean_24,
    CASE WHEN count(pres) OVER prior_24 = 24 THEN stddev_samp(pres) OVER prior_24 END AS pres_std_24,
    temp - (100 - rhum) / 5 AS dew_point,
    sin(2 * pi() * dayofyear(obs_time) / 365) AS doy_sin,
    cos(2 * pi() * dayofyear(obs_time) / 365) AS doy_cos,
    month(obs_time)::INT AS month,
    target
FROM remaining
WINDOW
    series AS (PARTITION BY station_id, period ORDER BY obs_time),
    prior_6 AS (PARTITION BY station_id, period ORDER BY obs_time ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    prior_24 AS (PARTITION BY station_id, period ORDER BY obs_time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY hour(obs_time) = snapshot_hour
