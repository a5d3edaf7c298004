SELECT service_day, line, vehicle_number, brigade, t AS ping_time, secs AS delta_time_s, metres AS delta_dist_m,
       prcp, coco, wind, rain
FROM segments_in_weather WHERE scope = 'plain'
