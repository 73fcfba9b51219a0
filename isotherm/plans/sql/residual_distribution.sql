-- The moments and histogram of each series' errors.
-- uses: centred_errors
WITH binned AS (
    SELECT
        *,
        CASE WHEN deviation >= 1e-6 THEN centred / deviation END AS z,
        cents - min(cents) OVER series AS above,
        max(cents) OVER series - min(cents) OVER series AS width,
        CASE WHEN width = 0 THEN 0 ELSE least(10 * above // width, 9) END AS slot
    FROM (SELECT *, round(error * 100)::BIGINT AS cents FROM centred_errors)
    WINDOW series AS (PARTITION BY model, station_id)
)
SELECT
    model,
    station_id,
    n,
    mean_error,
    deviation,
    avg(z ^ 3) AS skew,
    avg(z ^ 4) AS kurt,
    n / 6 * (skew ^ 2 + (kurt - 3) ^ 2 / 4) AS jarque_bera,
    [
        count(*) FILTER (slot = 0), count(*) FILTER (slot = 1),
        count(*) FILTER (slot = 2), count(*) FILTER (slot = 3),
        count(*) FILTER (slot = 4), count(*) FILTER (slot = 5),
        count(*) FILTER (slot = 6), count(*) FILTER (slot = 7),
        count(*) FILTER (slot = 8), count(*) FILTER (slot = 9)
    ] AS histogram
FROM binned
GROUP BY model, station_id, n, mean_error, deviation
