-- Statistics of the hours before each filled hour.
-- uses: filled_hours
SELECT
    station_id,
    obs_time,
    temp,
    prcp,
    CASE WHEN count(temp) OVER prior_6 = 6 THEN avg(temp) OVER prior_6 END AS temp_mean_6,
    CASE WHEN count(temp) OVER prior_6 = 6 THEN stddev_samp(temp) OVER prior_6 END AS temp_std_6,
    CASE WHEN count(temp) OVER prior_24 = 24 THEN avg(temp) OVER prior_24 END AS temp_mean_24,
    CASE WHEN count(temp) OVER prior_24 = 24 THEN stddev_samp(temp) OVER prior_24 END AS temp_std_24,
    (count(prcp) OVER prior_6 = 6 AND sum(prcp) OVER prior_6 > 0)::INT AS prcp_in_last_6,
    (count(prcp) OVER prior_12 = 12 AND sum(prcp) OVER prior_12 > 0)::INT AS prcp_in_last_12
FROM filled_hours
WINDOW
    prior_6 AS (PARTITION BY station_id ORDER BY obs_time ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    prior_12 AS (PARTITION BY station_id ORDER BY obs_time ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
    prior_24 AS (PARTITION BY station_id ORDER BY obs_time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
