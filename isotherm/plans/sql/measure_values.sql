-- Every measure of every first arrival of both archives, one to a row.
-- uses: first_hourly_readings, first_daily_readings
SELECT 'hourly' AS grain, station_id, obs_time, measure, reading
FROM first_hourly_readings
UNPIVOT INCLUDE NULLS (reading FOR measure IN (temp, rhum, prcp, snwd, wdir, wspd, wpgt, pres, tsun, cldc, coco))
UNION ALL
SELECT 'daily', station_id, obs_date::TIMESTAMP, measure, reading
FROM first_daily_readings
UNPIVOT INCLUDE NULLS (reading FOR measure IN (temp, tmin, tmax, rhum, prcp, snwd, wspd, wpgt, pres, tsun, cldc))
