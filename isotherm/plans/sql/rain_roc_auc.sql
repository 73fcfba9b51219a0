-- The ROC area from the mid-ranks of the wet days (the Mann-Whitney statistic).
-- uses: rain_outcomes
WITH pooled AS (
    SELECT * FROM rain_outcomes
    UNION ALL
    SELECT * REPLACE ('all' AS station_id) FROM rain_outcomes
), ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM pooled
    WINDOW ascending AS (PARTITION BY model, station_id ORDER BY probability)
)
SELECT
    model,
    station_id,
    count(*) FILTER (wet) AS n_wet,
    count(*) FILTER (NOT wet) AS n_dry,
    (sum(mid_rank) FILTER (wet) - n_wet * (n_wet + 1) / 2) / nullif(n_wet * n_dry, 0) AS auc
FROM ranked
GROUP BY model, station_id
