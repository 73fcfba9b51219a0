-- The autocorrelation of each series' errors at lags 1 to 10, and the Ljung-Box statistic.
-- uses: centred_errors
WITH correlations AS (
    SELECT
        a.model,
        a.station_id,
        lag_rows,
        a.n,
        CASE WHEN a.deviation >= 1e-6 THEN sum(a.centred * b.centred) / (a.n * a.deviation ^ 2) END AS acf
    FROM (SELECT *, unnest(range(1, 11))::INT AS lag_rows FROM centred_errors) AS a
    JOIN centred_errors AS b ON b.model = a.model AND b.station_id = a.station_id AND b.place = a.place + lag_rows
    GROUP BY a.model, a.station_id, lag_rows, a.n, a.deviation
)
SELECT
    *,
    n * (n + 2) * sum(acf ^ 2 / (n - lag_rows)) OVER (PARTITION BY model, station_id ORDER BY lag_rows) AS ljung_box
FROM correlations
