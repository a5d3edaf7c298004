SELECT service_day, line, vehicle_number, brigade, t AS ping_time, lat, lon, prev_t AS prev_time, prev_lat, prev_lon,
       secs AS delta_time_s, metres AS delta_dist_m, metres / nullif(secs, 0) AS speed_instant_mps
FROM all_segments
