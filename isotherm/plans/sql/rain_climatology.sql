-- How much and how often it rains, by month and by hour.
-- uses: whole_hours
WITH slotted AS (
    SELECT *, 'month' AS dimension, month(obs_time)::INT AS slot FROM whole_hours
    UNION ALL
    SELECT *, 'hour', hour(obs_time)::INT FROM whole_hours
)
SELECT
    station_id,
    dimension,
    slot,
    count(*) AS n_hours,
    coalesce(sum(prcp), 0) AS prcp_total,
    100 * count(*) FILTER (prcp > 0) / count(*) AS wet_pct
FROM slotted
WHERE obs_time >= '2022-05-26'
GROUP BY ALL
