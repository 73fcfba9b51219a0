-- The hours in which a main station and three neighbours lack nothing once short gaps are bridged.
-- uses: aligned_readings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY obs_time) AS place
    FROM aligned_readings
), anchored AS (
    SELECT
        *,
        last_value(reading IGNORE NULLS) OVER behind AS y0,
        last_value(reading IGNORE NULLS) OVER ahead AS y1,
        max(CASE WHEN reading IS NOT NULL THEN place END) OVER behind AS x0,
        min(CASE WHEN reading IS NOT NULL THEN place END) OVER ahead AS x1
    FROM numbered UNPIVOT INCLUDE NULLS (reading FOR measure IN (* EXCLUDE (station_id, obs_time, place)))
    WINDOW
        behind AS (PARTITION BY station_id, measure ORDER BY place),
        ahead AS (PARTITION BY station_id, measure ORDER BY place DESC)
), live_sides AS (
    SELECT station_id, split_part(side, '_', 1) AS side
    FROM stations UNPIVOT (member_id FOR side IN (west_id, east_id, north_id))
    WHERE member_id IN (SELECT station_id FROM whole_hours WHERE obs_time >= '2015-01-01')
    UNION ALL
    SELECT station_id, '' FROM stations
), filled AS (
    SELECT
        a.station_id,
        obs_time,
        measure,
        coalesce(
            reading,
            CASE WHEN place - x0 <= 3 THEN coalesce(y0 + (y1 - y0) * (place - x0) / (x1 - x0), y0) END,
            CASE WHEN split_part(measure, '_', 1) IN ('prcp', 'snwd', 'wpgt', 'cldc') THEN 0 END
        ) AS bridged
    FROM anchored AS a
    JOIN live_sides AS s ON s.station_id = a.station_id AND s.side = split_part(measure, '_', 2)
    QUALIFY bool_and(bridged IS NOT NULL) OVER (PARTITION BY a.station_id, obs_time)
)
SELECT *
FROM filled PIVOT (max(bridged) FOR measure IN (
    temp, rhum, prcp, snwd, wdir, wspd, wpgt, pres, cldc, coco,
    temp_west, pres_west, prcp_west, wspd_west, rhum_west, wdir_west,
    temp_east, pres_east, prcp_east, wspd_east, rhum_east, wdir_east,
    temp_north, pres_north, prcp_north, wspd_north, rhum_north, wdir_north
))
