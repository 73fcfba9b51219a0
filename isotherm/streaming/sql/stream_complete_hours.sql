-- The released hours once every reading has arrived.
-- uses: whole_hours
WITH known AS (
    SELECT station_id, obs_time, temp, pres FROM whole_hours WHERE temp + pres IS NOT NULL
)
SELECT
    own.*,
    west.temp - own.temp AS grad_temp_west, west.pres - own.pres AS grad_pres_west,
    east.temp - own.temp AS grad_temp_east, east.pres - own.pres AS grad_pres_east,
    north.temp - own.temp AS grad_temp_north, north.pres - own.pres AS grad_pres_north,
    south.temp - own.temp AS grad_temp_south, south.pres - own.pres AS grad_pres_south
FROM stations AS s
JOIN known AS own ON own.station_id = s.station_id
LEFT JOIN known AS west ON west.station_id = s.west_id AND west.obs_time = own.obs_time
LEFT JOIN known AS east ON east.station_id = s.east_id AND east.obs_time = own.obs_time
LEFT JOIN known AS north ON north.station_id = s.north_id AND north.obs_time = own.obs_time
LEFT JOIN known AS south ON south.station_id = s.south_id AND south.obs_time = own.obs_time
WHERE s.is_main
    AND (s.west_id IS NULL OR west.temp IS NOT NULL)
    AND (s.east_id IS NULL OR east.temp IS NOT NULL)
    AND (s.north_id IS NULL OR north.temp IS NOT NULL)
    AND (s.south_id IS NULL OR south.temp IS NOT NULL)
