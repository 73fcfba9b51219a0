-- The centred yearly mean and the mean of the week ahead.
-- uses: first_daily_readings
SELECT
    station_id,
    obs_date,
    temp,
    CASE WHEN count(temp) OVER around = 365 THEN avg(temp) OVER around END AS centred_365,
    CASE WHEN count(temp) OVER ahead = 7 THEN avg(temp) OVER ahead END AS ahead_7
FROM first_daily_readings
WINDOW
    around AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING),
    ahead AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
