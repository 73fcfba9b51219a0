-- Tomorrow's day and night by persistence, the monthly mean, and trend plus season.
-- uses: day_night_pairs
WITH periods AS (
    SELECT station_id, obs_date, 'day' AS period, temp_day AS x, target_temp_day AS actual, split FROM day_night_pairs
    UNION ALL
    SELECT station_id, obs_date, 'night', temp_night, target_temp_night, split FROM day_night_pairs
), dated AS (
    SELECT
        *,
        obs_date - DATE '2020-01-01' AS day_no,
        month(obs_date) AS month,
        dayofyear(obs_date) AS doy,
        md5(concat_ws('|', 42, station_id, period, obs_date)) AS digest
    FROM periods
), training AS (
    SELECT * FROM dated WHERE split = 'train'
), lines AS (
    SELECT
        station_id,
        period,
        CASE WHEN count(*) > 1 THEN regr_slope(x, day_no) ELSE 0 END AS slope,
        avg(x) - slope * avg(day_no) AS intercept
    FROM training
    GROUP BY station_id, period
), seasons AS (
    SELECT station_id, period, doy, avg(x - intercept - slope * day_no) AS season
    FROM training JOIN lines USING (station_id, period)
    GROUP BY ALL
), spreads AS (
    SELECT station_id, period, stddev_pop(x - intercept - slope * day_no - season) AS noise_sd
    FROM training JOIN lines USING (station_id, period) JOIN seasons USING (station_id, period, doy)
    GROUP BY ALL
), months AS (
    SELECT station_id, period, month, avg(x) AS monthly FROM training GROUP BY ALL
)
SELECT
    station_id,
    obs_date,
    period,
    actual,
    x AS persistence,
    monthly,
    intercept + slope * day_no + coalesce(season, 0) AS decomposition,
    noise_sd,
    decomposition + noise_sd
        * sqrt(-2 * ln((('0x' || substr(digest, 1, 12))::BIGINT + 0.5::DOUBLE) / 2 ^ 48))
        * cos(2 * pi() * ((('0x' || substr(digest, 13, 12))::BIGINT + 0.5::DOUBLE) / 2 ^ 48)) AS noisy
FROM dated
LEFT JOIN lines USING (station_id, period)
LEFT JOIN seasons USING (station_id, period, doy)
LEFT JOIN spreads USING (station_id, period)
LEFT JOIN months USING (station_id, period, month)
WHERE split = 'test'
