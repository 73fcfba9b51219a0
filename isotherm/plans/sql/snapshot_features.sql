-- Thirteen features of the 05:00 and 17:00 rows, and the mean of the twelve hours after them.
-- uses: filled_hours
WITH features AS (
    SELECT
        station_id,
        obs_time::DATE AS obs_date,
        CASE hour(obs_time) WHEN 5 THEN 'day' WHEN 17 THEN 'night' END AS period,
        temp AS temp_now, pres AS pres_now, rhum AS rhum_now,
        wspd AS wspd_now, cldc AS cldc_now, prcp AS prcp_now,
        pres - lag(pres, 3) OVER series AS pres_trend_3h,
        temp - lag(temp, 1) OVER series AS temp_trend_1h,
        temp - lag(temp, 3) OVER series AS temp_trend_3h,
        temp - (100 - rhum) / 5 AS dew_point,
        sin(2 * pi() * dayofyear(obs_time) / 365) AS doy_sin,
        cos(2 * pi() * dayofyear(obs_time) / 365) AS doy_cos,
        month(obs_time)::INT AS month,
        avg(temp) OVER (series ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS target
    FROM filled_hours
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_time)
)
SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL
