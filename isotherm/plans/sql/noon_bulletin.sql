-- Every known value of each station's 12:00 reading.
-- uses: first_hourly_readings
UNPIVOT (
    SELECT station_id, obs_time::DATE AS obs_date, temp, rhum, prcp, snwd, wdir, wspd, wpgt, pres, tsun, cldc, coco
    FROM first_hourly_readings
    WHERE obs_time::TIME = TIME '12:00:00'
) ON COLUMNS(* EXCLUDE (station_id, obs_date)) INTO NAME measure VALUE value
