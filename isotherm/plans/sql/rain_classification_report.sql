-- Both classes' counts and scores at the threshold 0.5, and their plain and weighted means.
-- uses: rain_outcomes
WITH classes AS (
    SELECT
        model,
        station_id,
        CASE WHEN positive THEN 'wet' ELSE 'dry' END AS label,
        count(*) FILTER (wet = positive) AS support,
        count(*) FILTER (wet = positive AND called = positive) AS tp,
        count(*) FILTER (wet <> positive AND called = positive) AS fp,
        count(*) FILTER (wet = positive AND called <> positive) AS fn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        avg((wet = called)::INT) AS accuracy
    FROM (SELECT *, probability > 0.5 AS called, unnest([true, false]) AS positive FROM rain_outcomes)
    GROUP BY model, station_id, positive
)
SELECT * FROM classes
UNION ALL BY NAME
SELECT model, station_id, 'macro' AS label, sum(support)::BIGINT AS support, avg(COLUMNS('_score$')), accuracy
FROM classes
GROUP BY model, station_id, accuracy
UNION ALL BY NAME
SELECT
    model,
    station_id,
    'weighted' AS label,
    sum(support)::BIGINT AS support,
    sum(COLUMNS('_score$') * support) / sum(support),
    accuracy
FROM classes
GROUP BY model, station_id, accuracy
