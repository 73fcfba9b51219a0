-- Every non-empty line after the header of each station's file, with its time if the line is good.
WITH files AS (
    SELECT station_id, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM stations JOIN station_files ON file_name = lower(station_name) || '.csv'
), numbered AS (
    SELECT
        station_id,
        string_split(lines[1], ',') AS header,
        generate_subscripts(lines, 1) AS line_no,
        unnest(lines) AS line
    FROM files
), cut AS (
    SELECT *, string_split(line, ',') AS cells, cells[list_position(header, 'time')] AS time_cell
    FROM numbered
    WHERE line_no > 1 AND line <> ''
)
SELECT
    station_id,
    line_no,
    header,
    cells,
    CASE
        WHEN len(cells) = len(header) AND strftime(try_cast(time_cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_cell
        THEN try_cast(time_cell AS TIMESTAMP)
    END AS obs_time
FROM cut
