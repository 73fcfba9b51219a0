-- The month's day or night mean for the seven dates after each station's last.
-- uses: whole_hours
WITH coming AS (
    SELECT station_id, max(obs_time)::DATE + to_hours(unnest(range(30, 30 + 7 * 24, 12))) AS period_start
    FROM whole_hours
    GROUP BY station_id
)
SELECT c.station_id, period_start, if(hour(period_start) = 6, 'day', 'night') AS period, avg(temp) AS prediction
FROM coming AS c
LEFT JOIN whole_hours AS h
    ON h.station_id = c.station_id
    AND month(obs_time - INTERVAL 6 HOUR) = month(period_start)
    AND (hour(obs_time) BETWEEN 6 AND 17) = (hour(period_start) = 6)
GROUP BY ALL
