-- The codes that each station has sent.
SELECT
    station_id,
    measure,
    coalesce(list_sort(list(DISTINCT code) FILTER (NOT isnan(code))), []) AS codes,
    bool_or(code IS NULL OR isnan(code)) AS has_missing
FROM hourly_readings UNPIVOT INCLUDE NULLS (code FOR measure IN (cldc, coco))
GROUP BY station_id, measure
