-- Quartiles, whiskers and outliers of the daily temperature in each month.
-- uses: first_daily_readings
WITH known AS (
    SELECT station_id, month(obs_date)::INT AS month, temp FROM first_daily_readings WHERE temp IS NOT NULL
), boxes AS (
    SELECT
        station_id,
        month,
        quantile_cont(temp, 0.25) AS q1,
        quantile_cont(temp, 0.5) AS median,
        quantile_cont(temp, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low,
        q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM known
    GROUP BY station_id, month
)
SELECT
    station_id,
    month,
    count(*) AS n,
    q1,
    median,
    q3,
    min(temp) FILTER (temp >= low) AS whisker_low,
    max(temp) FILTER (temp <= high) AS whisker_high,
    count(*) FILTER (temp < low) AS n_low,
    count(*) FILTER (temp > high) AS n_high
FROM known JOIN boxes USING (station_id, month)
GROUP BY ALL
