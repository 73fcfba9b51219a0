-- Each station on an unbroken hourly grid from 2018, filled by rule.
-- uses: whole_hours
WITH recent AS (
    SELECT *, true AS seen FROM whole_hours WHERE obs_time >= '2018-01-01'
), grid AS (
    SELECT station_id, unnest(generate_series(min(obs_time), max(obs_time), INTERVAL 1 HOUR)) AS obs_time
    FROM recent
    GROUP BY station_id
)
SELECT
    station_id,
    obs_time,
    coalesce(seen, false) AS observed,
    last_value(r.temp IGNORE NULLS) OVER so_far AS temp,
    last_value(r.rhum IGNORE NULLS) OVER so_far AS rhum,
    coalesce(r.prcp, 0) AS prcp,
    coalesce(r.snwd, 0) AS snwd,
    last_value(r.wdir IGNORE NULLS) OVER so_far AS wdir,
    last_value(r.wspd IGNORE NULLS) OVER so_far AS wspd,
    coalesce(r.wpgt, last_value(r.wspd IGNORE NULLS) OVER so_far) AS wpgt,
    last_value(r.pres IGNORE NULLS) OVER so_far AS pres,
    last_value(r.cldc IGNORE NULLS) OVER so_far AS cldc,
    coalesce(r.coco, 0) AS coco
FROM grid LEFT JOIN recent AS r USING (station_id, obs_time)
WINDOW so_far AS (PARTITION BY station_id ORDER BY obs_time)
