-- Hourly temperature as a trend plus a yearly and a daily cycle.
-- uses: hourly_targets
WITH moments AS (
    SELECT *, obs_time + to_hours(horizon) AS moment
    FROM (SELECT *, unnest(CASE split WHEN 'test' THEN [1, 24] ELSE [0] END) AS horizon FROM hourly_targets)
), dated AS (
    SELECT *, moment::DATE - DATE '2020-01-01' AS day_no, dayofyear(moment) AS doy, hour(moment) AS hour
    FROM moments
), lines AS (
    SELECT
        station_id,
        CASE WHEN min(day_no) < max(day_no) THEN regr_slope(temp, day_no) ELSE 0 END AS slope,
        avg(temp) - slope * avg(day_no) AS intercept
    FROM dated
    WHERE split = 'train'
    GROUP BY station_id
), trended AS (
    SELECT *, intercept + slope * day_no AS trend FROM dated LEFT JOIN lines USING (station_id)
), seasons AS (
    SELECT station_id, doy, avg(temp - trend) AS season FROM trended WHERE split = 'train' GROUP BY ALL
), cycles AS (
    SELECT station_id, hour, avg(temp - trend - season) AS daily
    FROM trended JOIN seasons USING (station_id, doy)
    WHERE split = 'train'
    GROUP BY ALL
), fitted AS (
    SELECT *, trend + coalesce(season, 0) + coalesce(daily, 0) AS fit
    FROM trended LEFT JOIN seasons USING (station_id, doy) LEFT JOIN cycles USING (station_id, hour)
), spreads AS (
    SELECT station_id, stddev_pop(temp - fit) AS noise_sd FROM fitted WHERE split = 'train' GROUP BY ALL
), forecasts AS (
    SELECT
        station_id,
        obs_time,
        max(fit) FILTER (horizon = 1) AS decomposition_1,
        max(fit) FILTER (horizon = 24) AS decomposition_24,
        md5(concat_ws('|', 42, station_id, 24, obs_time)) AS digest
    FROM fitted
    WHERE split = 'test'
    GROUP BY station_id, obs_time
)
SELECT
    * EXCLUDE (digest),
    decomposition_24 + noise_sd
        * sqrt(-2 * ln((('0x' || substr(digest, 1, 12))::BIGINT + 0.5::DOUBLE) / 2 ^ 48))
        * cos(2 * pi() * ((('0x' || substr(digest, 13, 12))::BIGINT + 0.5::DOUBLE) / 2 ^ 48)) AS noisy_24
FROM forecasts LEFT JOIN spreads USING (station_id)
