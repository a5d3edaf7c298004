SELECT service_day, line, row_key, total_dist_line_km, total_time_line_h, avg_speed_line_kmph
FROM line_totals WHERE split = 'none'
