-- The confusion counts at 99 thresholds.
-- uses: rain_outcomes
SELECT
    model,
    threshold_pct,
    count(*) FILTER (wet AND probability >= threshold_pct / 100) AS tp,
    count(*) FILTER (NOT wet AND probability >= threshold_pct / 100) AS fp,
    count(*) FILTER (wet AND probability < threshold_pct / 100) AS fn,
    count(*) FILTER (NOT wet AND probability < threshold_pct / 100) AS tn
FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM rain_outcomes)
GROUP BY model, threshold_pct
