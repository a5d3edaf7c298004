SELECT service_day, line, coalesce(sum(metres), 0) / 1000 AS total_dist_km,
       coalesce(sum(metres) FILTER (secs IS NULL OR metres > 30 * secs), 0) / 1000 AS jump_dist_km,
       coalesce(sum(secs), 0) / 3600 AS total_time_h,
       coalesce(sum(secs) FILTER (secs > 300), 0) / 3600 AS silent_time_h,
       jump_dist_km / nullif(total_dist_km, 0) AS jump_share, silent_time_h / nullif(total_time_h, 0) AS silent_share
FROM all_segments GROUP BY 1, 2
