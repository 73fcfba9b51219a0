-- The eleven daily summaries of the ridge model, where they lack nothing.
-- uses: daily_summaries
WITH chosen AS (
    SELECT
        station_id, obs_date, temp_mean, temp_min, temp_max, temp_std, pres_mean, pres_last, rhum_mean, wspd_mean,
        temp_evening, doy_sin, doy_cos, target
    FROM daily_summaries
)
SELECT * FROM chosen WHERE COLUMNS(*) IS NOT NULL
