-- The day and night aggregates once every reading has arrived.
-- uses: first_hourly_readings
SELECT
    station_id,
    time_bucket(INTERVAL 12 HOUR, obs_time, INTERVAL 6 HOUR) AS period_start,
    (hour(period_start) = 6)::INT AS is_day,
    count(*) AS n_readings,
    avg(temp) AS temp,
    avg(pres) AS pres,
    avg(rhum) AS rhum,
    avg(wspd) AS wspd,
    avg(cldc) AS cldc,
    coalesce(sum(prcp), 0) AS prcp_sum
FROM first_hourly_readings
GROUP BY station_id, period_start
