SELECT * EXCLUDE (split, coco, wind, row_key) FROM vehicle_totals WHERE split = 'rain'
