-- Tomorrow's rain by four simple rules.
-- uses: rain_daily_features
WITH priors AS (
    SELECT station_id, avg(rain_tomorrow) AS overall FROM rain_daily_features WHERE split = 'train' GROUP BY ALL
), months AS (
    SELECT station_id, month, avg(rain_today) AS monthly FROM rain_daily_features WHERE split = 'train' GROUP BY ALL
), chances AS (
    SELECT
        station_id,
        obs_date,
        unnest(['persistence', 'coin', 'prior', 'monthly_prior']) AS baseline,
        rain_tomorrow AS actual,
        unnest([rain_today, 0.5, overall, coalesce(monthly, overall)]) AS probability
    FROM rain_daily_features LEFT JOIN priors USING (station_id) LEFT JOIN months USING (station_id, month)
    WHERE split = 'test'
)
SELECT
    * EXCLUDE (digest),
    ((('0x' || substr(digest, 1, 12))::BIGINT + 0.5::DOUBLE) / 2 ^ 48 < probability)::INT AS prediction
FROM (SELECT *, md5(concat_ws('|', 42, station_id, baseline, obs_date)) AS digest FROM chances)
