-- Day and night mean temperatures with eight regressors.
-- uses: filled_hours
WITH periods AS (
    SELECT
        station_id,
        time_bucket(INTERVAL 12 HOUR, obs_time, INTERVAL 6 HOUR) AS period_start,
        avg(temp) AS temp, avg(pres) AS pres, avg(rhum) AS rhum, avg(cldc) AS cldc
    FROM filled_hours
    GROUP BY ALL
), regressors AS (
    SELECT
        station_id,
        period_start,
        temp,
        (hour(period_start) = 6)::INT AS is_day,
        sin(2 * pi() * dayofyear(period_start) / 365.25) AS doy_sin,
        cos(2 * pi() * dayofyear(period_start) / 365.25) AS doy_cos,
        avg(temp) OVER (
            PARTITION BY station_id, dayofyear(period_start), hour(period_start) ORDER BY period_start
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS climatology,
        lag(temp) OVER series AS temp_lag_1,
        lag(pres) OVER series AS pres_lag_1,
        lag(rhum) OVER series AS rhum_lag_1,
        lag(cldc) OVER series AS cldc_lag_1
    FROM periods
    WINDOW series AS (PARTITION BY station_id ORDER BY period_start)
)
SELECT * FROM regressors WHERE period_start >= '2022-01-01' AND COLUMNS(*) IS NOT NULL
