SELECT * EXCLUDE (split, coco, rain) FROM vehicle_totals WHERE split = 'wind'
