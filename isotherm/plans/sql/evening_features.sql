-- The 18:00 and 22:00 snapshots, with tomorrow's day and night mean.
-- uses: next_day_targets
WITH features AS (
    SELECT
        station_id,
        obs_time::DATE AS obs_date,
        CASE hour(obs_time) WHEN 18 THEN 'day' WHEN 22 THEN 'night' END AS period,
        temp AS temp_now, pres AS pres_now, rhum AS rhum_now,
        wspd AS wspd_now, cldc AS cldc_now, prcp AS prcp_now,
        pres - lag(pres, 3) OVER series AS pres_trend_3h,
        temp - lag(temp, 1) OVER series AS temp_trend_1h,
        temp - lag(temp, 3) OVER series AS temp_trend_3h,
        temp - (100 - rhum) / 5 AS dew_point
    FROM filled_hours
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_time)
)
SELECT features.*, CASE period WHEN 'day' THEN target_temp_day ELSE target_temp_night END AS target
FROM features JOIN next_day_targets USING (station_id, obs_date)
WHERE period IS NOT NULL
