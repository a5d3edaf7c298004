SELECT vehicle_number, t AS ping_time, line, brigade, lat, lon, count(*) OVER (PARTITION BY vehicle_number) AS pings
FROM plain_pings
WHERE vehicle_number IS NOT NULL AND lat BETWEEN 51 AND 54 AND lon BETWEEN 19 AND 23 AND t <= landed_at
QUALIFY row_number() OVER (PARTITION BY vehicle_number ORDER BY t DESC, lat, lon, line, brigade) = 1
