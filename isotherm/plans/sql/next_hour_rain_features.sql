-- The cleaned panel with short trends, and whether the next row has rain.
-- uses: clean_panel
WITH features AS (
    SELECT
        * EXCLUDE (prcp, coco, wpgt),
        sin(2 * pi() * hour(obs_time) / 24) AS hour_sin,
        cos(2 * pi() * hour(obs_time) / 24) AS hour_cos,
        sin(2 * pi() * month(obs_time) / 12) AS month_sin,
        cos(2 * pi() * month(obs_time) / 12) AS month_cos,
        pres - lag(pres, 3) OVER series AS pres_trend_3,
        rhum - lag(rhum, 3) OVER series AS rhum_trend_3,
        temp - lag(temp, 3) OVER series AS temp_trend_3,
        list_sum([prcp_west, prcp_east, prcp_north]) AS neighbor_rain_sum,
        lag(prcp) OVER series AS prcp_lag_1,
        lag(rhum) OVER series AS rhum_lag_1,
        rhum / nullif(pres + 0.00001, 0) AS rhum_pres_ratio,
        (lead(prcp) OVER series > 0)::INT AS rain_next
    FROM clean_panel
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_time)
)
SELECT station_id, obs_time, coalesce(COLUMNS(* EXCLUDE (station_id, obs_time)), 0)
FROM features
WHERE rain_next IS NOT NULL
