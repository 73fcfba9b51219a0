-- Sixteen features of a main station and its neighbours at 05:00 and 17:00, and the next twelve hours' mean.
-- uses: combined_panel
WITH features AS (
    SELECT
        station_id,
        obs_time::DATE AS obs_date,
        CASE hour(obs_time) WHEN 5 THEN 'day' WHEN 17 THEN 'night' END AS period,
        temp AS temp_start, pres AS pres_start, rhum AS rhum_start, wspd AS wspd_start,
        temp_west - temp AS diff_temp_west, pres_west - pres AS diff_pres_west,
        temp_east - temp AS diff_temp_east, pres_east - pres AS diff_pres_east,
        temp_north - temp AS diff_temp_north, pres_north - pres AS diff_pres_north,
        temp_south - temp AS diff_temp_south, pres_south - pres AS diff_pres_south,
        sin(radians(max(wdir) FILTER (hour(obs_time) = 0) OVER same_date)) AS wdir_sin,
        cos(radians(max(wdir) FILTER (hour(obs_time) = 0) OVER same_date)) AS wdir_cos,
        sin(2 * pi() * dayofyear(obs_time) / 365) AS doy_sin,
        cos(2 * pi() * dayofyear(obs_time) / 365) AS doy_cos,
        avg(temp) OVER coming AS target
    FROM combined_panel
    WINDOW
        same_date AS (PARTITION BY station_id, obs_time::DATE),
        coming AS (
            PARTITION BY station_id ORDER BY obs_time
            RANGE BETWEEN INTERVAL 1 HOUR FOLLOWING AND INTERVAL 12 HOUR FOLLOWING
        )
)
SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL
