-- Each site's four nearest stations, found by measuring the distance to every one.
WITH distances AS (
    SELECT
        site_id,
        station_id,
        2 * 6371 * asin(sqrt(least(
            1,
            sin(radians(s.lat - p.lat) / 2) ^ 2
                + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ^ 2
        ))) AS distance_km
    FROM sites AS p JOIN stations AS s ON isfinite(p.lat + p.lon) AND isfinite(s.lat + s.lon)
)
SELECT
    site_id,
    (row_number() OVER (PARTITION BY site_id ORDER BY round(distance_km, 9), station_id))::INT AS nearness,
    station_id,
    distance_km
FROM distances
QUALIFY nearness <= 4
