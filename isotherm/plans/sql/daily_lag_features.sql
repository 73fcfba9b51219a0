-- Ten backward-looking features of each complete daily reading, and the next temperature.
-- uses: first_daily_readings
WITH features AS (
    SELECT
        station_id,
        obs_date,
        temp,
        lag(temp, 1) OVER series AS temp_lag_1,
        lag(temp, 2) OVER series AS temp_lag_2,
        temp - temp_lag_1 AS temp_change,
        CASE WHEN count(temp) OVER last_7 = 7 THEN avg(temp) OVER last_7 END AS temp_mean_7,
        month(obs_date)::INT AS month,
        prcp, wspd, pres, rhum,
        lead(temp) OVER series AS target,
        tmin, tmax, wpgt, cldc
    FROM first_daily_readings
    WINDOW
        series AS (PARTITION BY station_id ORDER BY obs_date),
        last_7 AS (PARTITION BY station_id ORDER BY obs_date ROWS 6 PRECEDING)
)
SELECT * EXCLUDE (tmin, tmax, wpgt, cldc) FROM features WHERE COLUMNS(*) IS NOT NULL
