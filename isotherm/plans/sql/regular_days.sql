-- The daily archive with null rows for the dates that it lacks.
-- uses: first_daily_readings, missing_days
SELECT * FROM first_daily_readings
UNION ALL BY NAME
SELECT * FROM missing_days
