SELECT texts['id:Date'] AS service_day, texts['id:Lines'] AS line,
       count(*) FILTER (store_table = 'veh_stats') AS vehicle_records,
       count(*) FILTER (store_table = 'line_stats') AS line_records,
       coalesce(sum(dist_km) FILTER (store_table = 'veh_stats'), 0) AS vehicle_km,
       coalesce(sum(dist_km) FILTER (store_table = 'line_stats'), 0) AS line_km,
       CASE WHEN line_records = 0 THEN 'no_line' WHEN vehicle_records = 0 THEN 'no_vehicles'
            WHEN abs(vehicle_km - line_km) > 0.001 THEN 'differs' ELSE 'ok' END AS verdict
FROM stored_records
WHERE store_table IN ('veh_stats', 'line_stats') AND service_day IS NOT NULL AND line IS NOT NULL
GROUP BY 1, 2
