-- The state of each station's download.
-- uses: station_file_lines
WITH counted AS (
    SELECT station_id, count(*) AS n_lines, count(obs_time) AS n_good, count(DISTINCT obs_time) AS n_times
    FROM station_file_lines
    GROUP BY station_id
), headers AS (
    SELECT
        file_name,
        string_split(split_part(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10), 1), ',') AS header
    FROM station_files
)
SELECT
    station_id,
    CASE
        WHEN file_name IS NULL THEN 'missing'
        WHEN n_lines IS NULL THEN 'empty'
        WHEN NOT list_contains(header, 'time') THEN 'no_time'
        ELSE 'ok'
    END AS status,
    coalesce(n_good, 0) AS good_lines,
    coalesce(n_lines - n_good, 0) AS bad_lines,
    coalesce(n_good - n_times, 0) AS repeated_times,
    list_filter(
        ['cldc', 'coco', 'prcp', 'pres', 'rhum', 'snwd', 'temp', 'tsun', 'wdir', 'wpgt', 'wspd'],
        lambda measure: file_name IS NULL OR NOT list_contains(header, measure)
    ) AS absent_measures
FROM stations
LEFT JOIN headers ON file_name = lower(station_name) || '.csv'
LEFT JOIN counted USING (station_id)
