-- The hourly archive, interpolated and zero-filled.
-- uses: first_hourly_readings
WITH numbered AS (
    SELECT * EXCLUDE (seq, n_versions), row_number() OVER (PARTITION BY station_id ORDER BY obs_time) AS place
    FROM first_hourly_readings
), anchored AS (
    SELECT
        *,
        last_value(reading IGNORE NULLS) OVER behind AS y0,
        last_value(reading IGNORE NULLS) OVER ahead AS y1,
        max(CASE WHEN reading IS NOT NULL THEN place END) OVER behind AS x0,
        min(CASE WHEN reading IS NOT NULL THEN place END) OVER ahead AS x1
    FROM numbered UNPIVOT INCLUDE NULLS (reading FOR measure IN (* EXCLUDE (station_id, obs_time, place)))
    WINDOW
        behind AS (PARTITION BY station_id, measure ORDER BY place),
        ahead AS (PARTITION BY station_id, measure ORDER BY place DESC)
), filled AS (
    SELECT
        station_id,
        obs_time,
        measure,
        CASE
            WHEN reading IS NOT NULL OR coalesce(y0, y1) IS NULL OR measure IN ('wdir', 'coco') THEN reading
            WHEN measure IN ('prcp', 'snwd', 'wpgt', 'cldc', 'tsun') THEN 0
            ELSE coalesce(y0 + (y1 - y0) * (place - x0) / (x1 - x0), y0)
        END AS reading
    FROM anchored
)
SELECT
    *,
    year(obs_time)::INT AS year,
    month(obs_time)::INT AS month,
    day(obs_time)::INT AS day,
    dayofyear(obs_time)::INT AS day_of_year,
    hour(obs_time)::INT AS hour,
    sin(2 * pi() * hour(obs_time) / 24) AS hour_sin,
    cos(2 * pi() * hour(obs_time) / 24) AS hour_cos
FROM filled PIVOT (max(reading) FOR measure IN (temp, rhum, prcp, snwd, wdir, wspd, wpgt, pres, tsun, cldc, coco))
