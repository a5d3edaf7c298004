WITH owners AS (
    SELECT texts['id:VehicleNumber'] || '_' || texts['id:Date'] || '_' || texts['id:Lines'] || '_'
               || texts['id:Brigade'] AS new_key,
           min(row_key) AS old_key
    FROM stored_records WHERE store_table = 'veh_stats' GROUP BY ALL
)
SELECT new_key, cell_name AS old_cell_name, old_key,
       CASE WHEN lower(field_name) IN ('vehiclenumber', 'date', 'lines', 'brigade') THEN 'k'
            WHEN lower(field_name) IN ('totaldist_km', 'totaltime_h', 'avgspeed_kmph') THEN 'm'
            WHEN lower(field_name) IN ('analysisdate', 'busdatasource') THEN 'p'
       END || ':' || field_name AS new_cell_name,
       cell_value
FROM current_cells JOIN owners ON row_key = old_key
WHERE store_table = 'veh_stats' AND new_key IS NOT NULL AND new_cell_name IS NOT NULL
