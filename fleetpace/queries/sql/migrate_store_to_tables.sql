SELECT store_table, row_key, nullif(texts['id:Date'], 'None') AS service_day, nullif(texts['id:Lines'], 'None') AS line,
       nullif(texts['id:VehicleNumber'], 'None') AS vehicle_number, nullif(texts['id:Brigade'], 'None') AS brigade,
       numbers['id:coco'] AS coco, nullif(texts['id:Wind'], 'None') AS wind,
       CASE texts['id:Rain'] WHEN '0' THEN 0 WHEN '1' THEN 1 END AS rain,
       dist_km, numbers['stats:AvgDistLine_km'] AS avg_dist_km, time_h, speed_kmph
FROM stored_records
