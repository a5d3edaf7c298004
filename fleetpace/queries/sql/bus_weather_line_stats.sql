SELECT * EXCLUDE (split, total_time_line_h) FROM line_totals WHERE split = 'rain'
