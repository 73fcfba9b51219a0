-- Complete cleaned hours with the temperature 1 and 24 rows later.
-- uses: clean_hourly_history
WITH recorded AS (
    SELECT station_id, count(DISTINCT measure) AS n_measures
    FROM clean_hourly_history
    UNPIVOT (reading FOR measure IN (temp, rhum, prcp, snwd, wdir, wspd, wpgt, pres, tsun, cldc, coco))
    GROUP BY station_id
), labelled AS (
    SELECT *, lead(temp, 1) OVER series AS target_1, lead(temp, 24) OVER series AS target_24
    FROM clean_hourly_history
    WHERE obs_time = date_trunc('hour', obs_time)
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_time)
)
SELECT
    station_id,
    obs_time,
    temp,
    target_1,
    target_24,
    CASE
        WHEN obs_time > max(obs_time) OVER (PARTITION BY station_id) - INTERVAL 365 DAY THEN 'test'
        ELSE 'train'
    END AS split
FROM labelled JOIN recorded USING (station_id)
WHERE target_1 + target_24 IS NOT NULL
    AND list_count([temp, rhum, prcp, snwd, wdir, wspd, wpgt, pres, tsun, cldc, coco]) = n_measures
