SELECT report_day, line, avg_speed_line_mps, side, fence AS fence_mps
FROM fenced_values WHERE figure = 'report_line_speed_box' AND side IS NOT NULL
