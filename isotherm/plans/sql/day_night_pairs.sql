-- Each date's means beside the next date's, with the last year held out.
-- uses: day_night_dates
WITH paired AS (
    SELECT *, lead(temp_day) OVER series AS target_temp_day, lead(temp_night) OVER series AS target_temp_night
    FROM day_night_dates
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_date)
)
SELECT
    *,
    month(obs_date)::INT AS month,
    CASE
        WHEN obs_date > max(obs_date) OVER (PARTITION BY station_id) - INTERVAL 365 DAY THEN 'test'
        ELSE 'train'
    END AS split
FROM paired
WHERE target_temp_day IS NOT NULL
