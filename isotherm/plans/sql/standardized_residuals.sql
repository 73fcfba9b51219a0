-- Every forecast error in deviations from its series' mean.
-- uses: centred_errors
SELECT model, station_id, obs_time, error, CASE WHEN deviation >= 1e-6 THEN centred / deviation END AS z
FROM centred_errors
