-- The good lines of each station's file as typed rows.
-- uses: station_file_lines
WITH typed AS (
    SELECT
        *,
        list_transform(
            cells, lambda cell: CASE WHEN isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
        ) AS numbers
    FROM station_file_lines
    WHERE obs_time IS NOT NULL
)
SELECT
    station_id,
    line_no,
    obs_time,
    numbers[list_position(header, 'temp')] AS temp,
    numbers[list_position(header, 'rhum')] AS rhum,
    numbers[list_position(header, 'prcp')] AS prcp,
    numbers[list_position(header, 'snwd')] AS snwd,
    numbers[list_position(header, 'wdir')] AS wdir,
    numbers[list_position(header, 'wspd')] AS wspd,
    numbers[list_position(header, 'wpgt')] AS wpgt,
    numbers[list_position(header, 'pres')] AS pres,
    numbers[list_position(header, 'tsun')] AS tsun,
    numbers[list_position(header, 'cldc')] AS cldc,
    numbers[list_position(header, 'coco')] AS coco
FROM typed
