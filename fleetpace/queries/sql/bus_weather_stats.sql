SELECT * EXCLUDE (split, wind, rain) FROM vehicle_totals WHERE split = 'coco'
