-- The combined table's cycles and gradients.
-- uses: combined_panel
SELECT
    station_id,
    obs_time,
    temp,
    pres,
    sin(2 * pi() * hour(obs_time) / 24) AS hour_sin,
    cos(2 * pi() * hour(obs_time) / 24) AS hour_cos,
    sin(2 * pi() * dayofyear(obs_time) / 365) AS doy_sin,
    cos(2 * pi() * dayofyear(obs_time) / 365) AS doy_cos,
    temp_west - temp AS grad_temp_west, pres_west - pres AS grad_pres_west,
    temp_east - temp AS grad_temp_east, pres_east - pres AS grad_pres_east,
    temp_north - temp AS grad_temp_north, pres_north - pres AS grad_pres_north,
    temp_south - temp AS grad_temp_south, pres_south - pres AS grad_pres_south
FROM combined_panel
