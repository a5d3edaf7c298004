SELECT row_key,
       unnest(['id:Date', 'id:Lines', 'id:coco', 'id:VehicleNumber', 'id:Brigade', 'meta:AnalysisDate',
               'meta:BusDataSource']) AS cell_name,
       unnest([report_day, coalesce(line, 'None'), coalesce(coco::TEXT, 'None'), coalesce(vehicle_number, 'None'),
               coalesce(brigade, 'None'), '2023-01-04T00:11:00', 'segments/' || report_day]) AS text_value,
       NULL::DOUBLE AS number_value
FROM report_records
UNION ALL
SELECT row_key, cell_name, if(isfinite(v), NULL, coalesce(v::TEXT, 'None')), if(isfinite(v), v, NULL)
FROM (
    SELECT row_key, unnest(['stats:TotalDist_km', 'stats:TotalTime_h', 'stats:AvgSpeed_kmph']) AS cell_name,
           unnest([total_dist_km, total_time_h, avg_speed_kmph]) AS v
    FROM report_records
)
