-- Twenty features of a main station's 23:00 and of the rain before that date, and whether it rains the next day.
-- uses: combined_panel
WITH hours AS (
    SELECT *, obs_time::DATE AS obs_date FROM combined_panel WHERE obs_time >= '2022-05-26'
), days AS (
    SELECT station_id, obs_date, sum(coalesce(prcp, 0)) AS rain FROM hours GROUP BY ALL
), wet_evenings AS (
    SELECT station_id, obs_date + 1 AS obs_date, reach || side AS finding
    FROM (SELECT *, unnest([6, 12]) AS reach FROM hours)
    UNPIVOT (amount FOR side IN (prcp_west AS west, prcp_east AS east, prcp_north AS north, prcp_south AS south))
    WHERE hour(obs_time) >= 24 - reach
    GROUP BY station_id, obs_date, reach, side
    HAVING count(*) = reach AND sum(amount) > 0
), features AS (
    SELECT
        s.station_id,
        s.obs_date,
        s.temp, s.pres, s.rhum, s.wspd,
        s.temp - (100 - s.rhum) / 5 AS dew_point,
        s.rhum - evening.rhum AS rhum_rise_3h,
        yesterday.rain AS prcp_1d,
        (yesterday.rain > 0)::INT AS rain_yesterday_any,
        sin(2 * pi() * dayofyear(s.obs_date) / 365) AS doy_sin,
        cos(2 * pi() * dayofyear(s.obs_date) / 365) AS doy_cos,
        coalesce(list_contains(findings, '6west')::INT, 0) AS rain_6h_west,
        coalesce(list_contains(findings, '12west')::INT, 0) AS rain_12h_west,
        coalesce(list_contains(findings, '6east')::INT, 0) AS rain_6h_east,
        coalesce(list_contains(findings, '12east')::INT, 0) AS rain_12h_east,
        coalesce(list_contains(findings, '6north')::INT, 0) AS rain_6h_north,
        coalesce(list_contains(findings, '12north')::INT, 0) AS rain_12h_north,
        coalesce(list_contains(findings, '6south')::INT, 0) AS rain_6h_south,
        coalesce(list_contains(findings, '12south')::INT, 0) AS rain_12h_south,
        sin(radians(midnight.wdir)) AS wdir_sin,
        cos(radians(midnight.wdir)) AS wdir_cos,
        (tomorrow.rain > 0)::INT AS rain_tomorrow
    FROM hours AS s
    LEFT JOIN (SELECT station_id, obs_date, list(finding) AS findings FROM wet_evenings GROUP BY ALL)
        USING (station_id, obs_date)
    JOIN hours AS evening ON evening.station_id = s.station_id AND evening.obs_time = s.obs_time - INTERVAL 26 HOUR
    JOIN hours AS midnight ON midnight.station_id = s.station_id AND midnight.obs_time = s.obs_date::TIMESTAMP
    JOIN days AS yesterday ON yesterday.station_id = s.station_id AND yesterday.obs_date = s.obs_date - 1
    JOIN days AS tomorrow ON tomorrow.station_id = s.station_id AND tomorrow.obs_date = s.obs_date + 1
    WHERE hour(s.obs_time) = 23
)
SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL
