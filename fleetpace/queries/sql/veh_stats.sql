SELECT * EXCLUDE (split, coco, wind, rain) FROM vehicle_totals WHERE split = 'none'
