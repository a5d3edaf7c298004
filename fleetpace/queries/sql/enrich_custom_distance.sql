SELECT service_day, line, vehicle_number, brigade, t AS ping_time, lat, lon, secs AS delta_time_s,
       if(h IS NULL, NULL, 2 * 6371000 * asin(sqrt(least(greatest(h, 0), 1)))) AS delta_dist_m,
       delta_dist_m / nullif(secs, 0) AS speed_instant_mps
FROM (
    SELECT *, sin(radians(lat - prev_lat) / 2) ** 2
              + cos(radians(lat)) * cos(radians(prev_lat)) * sin(radians(lon - prev_lon) / 2) ** 2 AS h
    FROM plain_segments
)
