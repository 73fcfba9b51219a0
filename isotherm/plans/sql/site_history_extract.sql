-- Each site's nearest station, and the length of that station's histories.
-- uses: nearest_stations
SELECT
    site_id,
    station_id,
    station_name,
    (SELECT count(DISTINCT obs_time) FROM hourly_readings AS h WHERE h.station_id = n.station_id) AS hourly_rows,
    (SELECT count(DISTINCT obs_date) FROM daily_readings AS d WHERE d.station_id = n.station_id) AS daily_rows
FROM nearest_stations AS n JOIN stations USING (station_id)
WHERE nearness = 1
