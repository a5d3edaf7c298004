WITH listed(store_table, ids, stats) AS (VALUES
    ('veh_stats', 'Date Lines VehicleNumber Brigade', 'TotalDist_km TotalTime_h AvgSpeed_kmph'),
    ('line_stats', 'Date Lines', 'TotalDistLine_km TotalTimeLine_h AvgSpeedLine_kmph'),
    ('bus_weather_stats', 'Date Lines coco VehicleNumber Brigade', 'TotalDist_km TotalTime_h AvgSpeed_kmph'),
    ('bus_weather_wind_stats', 'Date Lines VehicleNumber Brigade Wind', 'TotalDist_km TotalTime_h AvgSpeed_kmph'),
    ('bus_weather_line_stats', 'Date Lines Rain', 'TotalDistLine_km AvgDistLine_km AvgTimeLine_h AvgSpeedLine_kmph')
),
checked AS (
    SELECT *, map_keys(texts) AS present, ['id:' || name FOR name IN split(ids, ' ')] AS id_cells,
           ['stats:' || name FOR name IN split(stats, ' ')] AS stats_cells,
           ['meta:AnalysisDate', 'meta:BusDataSource'] AS meta_cells
    FROM stored_records JOIN listed USING (store_table)
)
SELECT store_table, row_key, 'missing_id' AS problem FROM checked WHERE NOT list_has_all(present, id_cells)
UNION ALL
SELECT store_table, row_key, 'missing_meta' FROM checked WHERE NOT list_has_all(present, meta_cells)
UNION ALL
SELECT store_table, row_key, 'missing_stats' FROM checked WHERE NOT list_has_all(present, stats_cells)
UNION ALL
SELECT store_table, row_key, 'unexpected_cell' FROM checked
WHERE NOT list_has_all(id_cells || meta_cells || stats_cells, present)
UNION ALL
SELECT store_table, row_key, 'key_mismatch' FROM checked
WHERE list_has_all(present, id_cells) AND array_to_string([texts[name] FOR name IN id_cells], '_') <> row_key
UNION ALL
SELECT store_table, row_key, 'unknown_table' FROM stored_records ANTI JOIN listed USING (store_table)
