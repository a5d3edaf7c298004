WITH target AS (SELECT * FROM stored_records WHERE store_table = 'bus_weather_stats')
SELECT row_key, if(row_key IN (SELECT row_key FROM target), 'updated', 'inserted') AS outcome,
       if(isfinite(total_dist_km), total_dist_km, NULL) AS total_dist_km,
       if(isfinite(total_time_h), total_time_h, NULL) AS total_time_h,
       if(isfinite(avg_speed_kmph), avg_speed_kmph, NULL) AS avg_speed_kmph
FROM report_records
UNION ALL
SELECT row_key, 'kept', dist_km, time_h, speed_kmph FROM target ANTI JOIN report_records USING (row_key)
