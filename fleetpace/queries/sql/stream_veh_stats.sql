SELECT service_day, line, vehicle_number, brigade, count(*) AS segments, sum(metres) / 1000 AS total_dist_km,
       sum(secs) / 3600 AS total_time_h, total_dist_km / nullif(total_time_h, 0) AS avg_speed_kmph
FROM plain_segments GROUP BY 1, 2, 3, 4
