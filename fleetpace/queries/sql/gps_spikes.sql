SELECT * EXCLUDE (direct_m, direct_s, via_m), via_m - direct_m AS detour_m
FROM (
    SELECT a.vehicle_number, a.t AS ping_time, a.line, a.lat, a.lon, a.mps AS speed_in_mps, b.mps AS speed_out_mps,
           6371000 * sqrt((radians(b.lon - a.prev_lon) * cos(radians((b.lat + a.prev_lat) / 2))) ** 2
                          + radians(b.lat - a.prev_lat) ** 2) AS direct_m,
           a.secs + b.secs AS direct_s, a.metres + b.metres AS via_m
    FROM steps a JOIN steps b ON a.vehicle_number = b.vehicle_number AND a.t = b.prev_t
)
WHERE speed_in_mps > 30 AND speed_out_mps > 30 AND direct_m / direct_s <= 30
