SELECT report_day, line, vehicle_number, brigade, coco, total_dist_km, side, fence AS fence_km
FROM fenced_values WHERE figure = 'report_distance_box' AND side IS NOT NULL
