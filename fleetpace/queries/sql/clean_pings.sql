SELECT service_day, landed_at, line, vehicle_number, brigade, ping_time, lat, lon,
       coalesce(flaw, if(row_number() OVER w = 1, 'ok', 'duplicate')) AS verdict
FROM (
    SELECT *, CASE WHEN vehicle_number IS NULL THEN 'no_vehicle' WHEN t IS NULL THEN 'bad_time'
                   WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
                   WHEN NOT (lat BETWEEN 51 AND 54 AND lon BETWEEN 19 AND 23) THEN 'outside_area' END AS flaw
    FROM plain_pings
)
WINDOW w AS (PARTITION BY flaw, vehicle_number, ping_time ORDER BY lat, lon, line, brigade, landed_at, service_day)
