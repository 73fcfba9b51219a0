-- Summaries of each date's cleaned readings, with the previous date's and the next date's mean. Nulls stay.
-- uses: clean_hourly_history
WITH days AS (
    SELECT
        station_id,
        obs_time::DATE AS obs_date,
        avg(temp) AS temp_mean, max(temp) AS temp_max, min(temp) AS temp_min, stddev_samp(temp) AS temp_std,
        avg(pres) AS pres_mean, min(pres) AS pres_min,
        arg_max_null(pres, obs_time) - arg_min_null(pres, obs_time) AS pres_trend_day,
        avg(rhum) AS rhum_mean, avg(wspd) AS wspd_mean, max(wspd) AS wspd_max,
        coalesce(sum(prcp), 0) AS prcp_sum,
        avg(temp) FILTER (hour BETWEEN 20 AND 23) AS temp_evening,
        avg(temp) FILTER (hour BETWEEN 6 AND 9) AS temp_morning,
        temp_evening - temp_morning AS day_dynamic,
        arg_max_null(pres, obs_time) AS pres_last
    FROM clean_hourly_history
    GROUP BY station_id, obs_date
)
SELECT
    d.*,
    sin(2 * pi() * dayofyear(d.obs_date) / 365) AS doy_sin,
    cos(2 * pi() * dayofyear(d.obs_date) / 365) AS doy_cos,
    yesterday.temp_mean AS temp_mean_lag_1,
    yesterday.temp_evening AS temp_evening_lag_1,
    tomorrow.temp_mean AS target
FROM days AS d
LEFT JOIN days AS yesterday ON yesterday.station_id = d.station_id AND yesterday.obs_date = d.obs_date - 1
LEFT JOIN days AS tomorrow ON tomorrow.station_id = d.station_id AND tomorrow.obs_date = d.obs_date + 1
