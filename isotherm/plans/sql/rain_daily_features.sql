-- Ten daily features and whether it rains the next day.
-- uses: filled_hours
WITH days AS (
    SELECT
        station_id,
        obs_time::DATE AS obs_date,
        sum(prcp) AS prcp,
        avg(temp) AS temp, avg(pres) AS pres, avg(rhum) AS rhum, avg(wspd) AS wspd,
        (sum(prcp) > 0)::INT AS rain_today
    FROM filled_hours
    WHERE obs_time >= '2022-05-26'
    GROUP BY ALL
), labelled AS (
    SELECT
        d.*,
        month(d.obs_date)::INT AS month,
        dayofyear(d.obs_date)::INT AS day_of_year,
        sin(2 * pi() * dayofyear(d.obs_date) / 365) AS doy_sin,
        cos(2 * pi() * dayofyear(d.obs_date) / 365) AS doy_cos,
        t.rain_today AS rain_tomorrow
    FROM days AS d JOIN days AS t ON t.station_id = d.station_id AND t.obs_date = d.obs_date + 1
)
SELECT
    *,
    CASE
        WHEN row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC) <= 365 THEN 'test'
        ELSE 'train'
    END AS split
FROM labelled
WHERE COLUMNS(*) IS NOT NULL
