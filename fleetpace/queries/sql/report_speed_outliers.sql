SELECT report_day, band, line, vehicle_number, brigade, coco, avg_speed_kmph, side, fence AS fence_kmph
FROM fenced_values WHERE figure = 'report_speed_box_by_band' AND side IS NOT NULL
