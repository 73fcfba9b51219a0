-- Each main station's whole hours from 2015 beside those of three neighbours, with nothing filled.
-- uses: whole_hours
WITH members AS (
    SELECT station_id, unnest([station_id, west_id, east_id, north_id]) AS member_id FROM stations WHERE is_main
), spine AS (
    SELECT DISTINCT m.station_id, obs_time FROM members AS m JOIN whole_hours AS h ON h.station_id = member_id
)
SELECT
    t.station_id,
    t.obs_time,
    own.temp, own.rhum, own.prcp, own.snwd, own.wdir, own.wspd, own.wpgt, own.pres, own.cldc, own.coco,
    west.temp AS temp_west, west.pres AS pres_west, west.prcp AS prcp_west,
    west.wspd AS wspd_west, west.rhum AS rhum_west, west.wdir AS wdir_west,
    east.temp AS temp_east, east.pres AS pres_east, east.prcp AS prcp_east,
    east.wspd AS wspd_east, east.rhum AS rhum_east, east.wdir AS wdir_east,
    north.temp AS temp_north, north.pres AS pres_north, north.prcp AS prcp_north,
    north.wspd AS wspd_north, north.rhum AS rhum_north, north.wdir AS wdir_north
FROM spine AS t
JOIN stations AS s ON s.station_id = t.station_id
LEFT JOIN whole_hours AS own ON own.station_id = t.station_id AND own.obs_time = t.obs_time
LEFT JOIN whole_hours AS west ON west.station_id = s.west_id AND west.obs_time = t.obs_time
LEFT JOIN whole_hours AS east ON east.station_id = s.east_id AND east.obs_time = t.obs_time
LEFT JOIN whole_hours AS north ON north.station_id = s.north_id AND north.obs_time = t.obs_time
WHERE t.obs_time >= '2015-01-01'
