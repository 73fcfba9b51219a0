-- The month-by-hour mean for the 24 hours after each station's last.
-- uses: whole_hours
WITH coming AS (
    SELECT station_id, max(obs_time) + to_hours(unnest(range(1, 25))) AS obs_time FROM whole_hours GROUP BY station_id
)
SELECT c.station_id, c.obs_time, avg(temp) AS prediction
FROM coming AS c
LEFT JOIN whole_hours AS h
    ON h.station_id = c.station_id AND month(h.obs_time) = month(c.obs_time) AND hour(h.obs_time) = hour(c.obs_time)
GROUP BY ALL
