-- Definitions that the statements in this folder build on. DuckDB evaluates only those that are used.
WITH all_pings AS (
    SELECT *, false AS drifted, if(lon IS NULL, 'missing', 'plain') AS lon_source FROM pings
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(lon.member0::DOUBLE, lon.member1::DOUBLE) AS lon), true AS drifted,
           CASE WHEN d.lon.member0 IS NOT NULL THEN 'member0'
                WHEN d.lon.member1 IS NOT NULL THEN 'member1' ELSE 'missing' END AS lon_source
    FROM drifted_pings d
),
parsed_pings AS (
    SELECT *, CASE WHEN regexp_full_match(ping_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                    AND ping_time NOT LIKE '0000%' THEN try_cast(ping_time AS TIMESTAMP) END AS t
    FROM all_pings
),
plain_pings AS (SELECT * FROM parsed_pings WHERE NOT drifted),
fresh_pings AS (SELECT * FROM plain_pings WHERE landed_at BETWEEN t AND t + INTERVAL 600 SECOND),
scoped_segments AS (
    SELECT *, date_diff('second', prev_t, t) AS secs,
           6371000 * sqrt((radians(lon - prev_lon) * cos(radians((lat + prev_lat) / 2))) ** 2
                          + radians(lat - prev_lat) ** 2) AS metres
    FROM (
        SELECT *, lag(t) OVER w AS prev_t, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
        FROM (SELECT *, 'all' AS scope FROM parsed_pings UNION ALL SELECT *, 'plain' FROM plain_pings)
        WINDOW w AS (PARTITION BY scope, service_day, vehicle_number
                     ORDER BY t NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, line NULLS FIRST, brigade NULLS FIRST)
    )
),
all_segments AS (SELECT * FROM scoped_segments WHERE scope = 'all'),
plain_segments AS (SELECT * FROM scoped_segments WHERE scope = 'plain'),
segments_in_weather AS (
    SELECT s.*, prcp, coco, wind, if(prcp > 0, 1, 0) AS rain
    FROM scoped_segments s JOIN weather_hours w
      ON year(obs_date) = left(service_day, 4)::INT AND month(obs_date) = month(t)
     AND day(obs_date) = day(t) AND obs_hour = hour(t)
),
vehicle_totals AS (
    SELECT split, service_day, line, vehicle_number, brigade, coco, wind, rain,
           concat_ws('_', service_day, coalesce(line, 'None'), if(split = 'coco', coalesce(coco::TEXT, 'None'), NULL),
                     coalesce(vehicle_number, 'None'), coalesce(brigade, 'None'),
                     if(split = 'wind', coalesce(wind, 'None'), NULL)) AS row_key,
           sum(metres) / 1000 AS total_dist_km, sum(secs) / 3600 AS total_time_h,
           total_dist_km / nullif(total_time_h, 0) AS avg_speed_kmph
    FROM (
        SELECT *, 'none' AS split FROM all_segments
        UNION ALL BY NAME SELECT * EXCLUDE (wind, rain), 'coco' AS split FROM segments_in_weather
        UNION ALL BY NAME SELECT * EXCLUDE (coco, rain), 'wind' AS split FROM segments_in_weather
        UNION ALL BY NAME SELECT * EXCLUDE (coco, wind), 'rain' AS split FROM segments_in_weather
    )
    WHERE scope = 'all'
    GROUP BY split, service_day, line, vehicle_number, brigade, coco, wind, rain
),
line_totals AS (
    SELECT split, service_day, line, rain, concat_ws('_', service_day, coalesce(line, 'None'), rain) AS row_key,
           sum(total_dist_km) AS total_dist_line_km, sum(total_time_h) AS total_time_line_h,
           avg(total_dist_km) AS avg_dist_line_km, avg(total_time_h) AS avg_time_line_h,
           avg(nullif(avg_speed_kmph, 0)) AS avg_speed_line_kmph
    FROM vehicle_totals WHERE split IN ('none', 'rain') GROUP BY split, service_day, line, rain
),
fixes AS (
    SELECT vehicle_number, t, lat, lon, line, brigade FROM plain_pings
    WHERE vehicle_number IS NOT NULL AND t IS NOT NULL AND lat BETWEEN 51 AND 54 AND lon BETWEEN 19 AND 23
    QUALIFY row_number() OVER (PARTITION BY vehicle_number, t ORDER BY lat, lon, line, brigade) = 1
),
steps AS (
    SELECT *, date_diff('second', prev_t, t) AS secs,
           6371000 * sqrt((radians(lon - prev_lon) * cos(radians((lat + prev_lat) / 2))) ** 2
                          + radians(lat - prev_lat) ** 2) AS metres,
           metres / secs AS mps
    FROM (
        SELECT *, lag(t) OVER w AS prev_t, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
               lag(line) OVER w AS prev_line, lag(brigade) OVER w AS prev_brigade
        FROM fixes WINDOW w AS (PARTITION BY vehicle_number ORDER BY t)
    )
),
legs AS (SELECT * FROM steps WHERE secs <= 300 AND mps <= 30),
legs_in_weather AS (
    SELECT legs.*, prcp, wspd, temp_c, coco
    FROM legs LEFT JOIN (
        SELECT obs_date, obs_hour, max(prcp) AS prcp, max(wspd) AS wspd, max(temp_c) AS temp_c, max(coco) AS coco
        FROM weather_hours GROUP BY ALL
    ) ON obs_date = t::DATE AND obs_hour = hour(t)
),
banded_reports AS (
    SELECT *, CASE WHEN coco IS NULL OR isnan(coco) THEN 'unknown' WHEN coco <= 2 THEN 'best'
                   WHEN coco <= 5 THEN 'average' ELSE 'worst' END AS band
    FROM vehicle_reports
),
charted_values AS (
    SELECT *, 'report_line_speed_box' AS figure, 'all' AS series, avg_speed_line_mps AS v
    FROM line_reports WHERE isfinite(avg_speed_line_mps)
    UNION ALL BY NAME
    SELECT *, 'report_speed_box_by_band' AS figure, band AS series, avg_speed_kmph AS v
    FROM banded_reports WHERE isfinite(avg_speed_kmph) AND band <> 'unknown'
    UNION ALL BY NAME
    SELECT *, 'report_distance_box' AS figure, 'all' AS series, total_dist_km AS v
    FROM banded_reports WHERE isfinite(avg_speed_kmph) AND isfinite(total_dist_km)
),
fenced_values AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi,
           CASE WHEN v < fence_lo THEN 'low' WHEN v > fence_hi THEN 'high' END AS side,
           if(v < fence_lo, fence_lo, fence_hi) AS fence
    FROM charted_values JOIN (
        SELECT report_day, figure, series, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3
        FROM charted_values GROUP BY ALL
    ) USING (report_day, figure, series)
),
boxes AS (
    SELECT report_day, figure, series, count(*) AS n, q1, median, q3,
           least(min(v) FILTER (v >= fence_lo), q1) AS whisker_lo,
           greatest(max(v) FILTER (v <= fence_hi), q3) AS whisker_hi, count(side) AS n_outliers
    FROM fenced_values GROUP BY report_day, figure, series, q1, median, q3
),
bins AS (
    SELECT report_day, series, bin_no::INT AS bin_no, bin_lo, bin_hi,
           count(*) FILTER (v >= bin_lo AND (v < bin_hi OR bin_no = 9)) AS n
    FROM (
        SELECT *, lo + bin_no * ((hi - lo) / 10) AS bin_lo,
               if(bin_no = 9, hi, lo + (bin_no + 1) * ((hi - lo) / 10)) AS bin_hi
        FROM (
            SELECT report_day, figure, series, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
                   max(v) + if(min(v) = max(v), 0.5, 0) AS hi, unnest(range(10)) AS bin_no
            FROM charted_values WHERE figure = 'report_speed_box_by_band' GROUP BY report_day, figure, series
        )
    ) JOIN charted_values USING (report_day, figure, series)
    GROUP BY ALL
),
ranked_lines AS (
    SELECT report_day, (row_number() OVER (PARTITION BY report_day ORDER BY avg(v) DESC, line))::INT AS place,
           line, avg(v) AS mean_dist_km
    FROM charted_values WHERE figure = 'report_distance_box' AND line IS NOT NULL
    GROUP BY report_day, line QUALIFY place <= 10
),
report_records AS (
    SELECT *, concat_ws('_', report_day, coalesce(line, 'None'), coalesce(coco::TEXT, 'None'),
                        coalesce(vehicle_number, 'None'), coalesce(brigade, 'None')) AS row_key
    FROM vehicle_reports
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY total_dist_km DESC, total_time_h DESC,
                               avg_speed_kmph DESC, line DESC, vehicle_number DESC, brigade DESC) = 1
),
current_cells AS (
    SELECT *, regexp_replace(cell_name, '^[^:]*:', '') AS field_name,
           if(isfinite(try_cast(cell_value AS DOUBLE)), try_cast(cell_value AS DOUBLE), NULL) AS number
    FROM stored_cells
    QUALIFY row_number() OVER (PARTITION BY store_table, row_key, cell_name ORDER BY written_at DESC) = 1
),
stored_records AS (
    SELECT *,
           numbers[if(store_table IN ('line_stats', 'bus_weather_line_stats'),
                      'stats:TotalDistLine_km', 'stats:TotalDist_km')] AS dist_km,
           numbers[CASE store_table WHEN 'line_stats' THEN 'stats:TotalTimeLine_h'
                        WHEN 'bus_weather_line_stats' THEN 'stats:AvgTimeLine_h'
                        ELSE 'stats:TotalTime_h' END] AS time_h,
           numbers[if(store_table IN ('line_stats', 'bus_weather_line_stats'),
                      'stats:AvgSpeedLine_kmph', 'stats:AvgSpeed_kmph')] AS speed_kmph
    FROM (
        SELECT store_table, row_key, map_from_entries(list((cell_name, cell_value))) AS texts,
               map_from_entries(list((cell_name, number))) AS numbers
        FROM current_cells GROUP BY ALL
    )
),
fetched_records AS (
    SELECT row_key, texts['id:Date'] AS service_day, texts['id:Lines'] AS line,
           texts['id:VehicleNumber'] AS vehicle_number, texts['id:Brigade'] AS brigade,
           texts['stats:TotalDist_km'] AS total_dist_km, texts['stats:TotalTime_h'] AS total_time_h,
           texts['stats:AvgSpeed_kmph'] AS avg_speed_kmph, texts['meta:AnalysisDate'] AS analysis_date,
           texts['meta:BusDataSource'] AS bus_data_source
    FROM stored_records WHERE store_table = 'veh_stats' AND starts_with(row_key, '20221231')
),
answers AS (
    SELECT *, CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'broken'
                   WHEN json_type(body, '$.result') IS DISTINCT FROM 'ARRAY' THEN 'refused'
                   WHEN json_array_length(body, '$.result') = 0 THEN 'no_items' ELSE 'good' END AS kind
    FROM (SELECT response_id, polled_at, if(json_valid(payload), payload, 'null') AS body FROM feed_responses)
),
feed_reports AS (
    SELECT response_id, polled_at, item_no::INT AS item_no, strftime(polled_at, '%Y%m%d') AS service_day,
           if(json_type(item, '$.Lines') = 'VARCHAR', item ->> '$.Lines', NULL) AS line,
           if(json_type(item, '$.VehicleNumber') = 'VARCHAR', item ->> '$.VehicleNumber', NULL) AS vehicle_number,
           if(json_type(item, '$.Brigade') = 'VARCHAR', item ->> '$.Brigade', NULL) AS brigade,
           if(json_type(item, '$.Time') = 'VARCHAR', item ->> '$.Time', NULL) AS ping_time,
           if(json_type(item, '$.Lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), item ->> '$.Lat', NULL)::DOUBLE AS lat,
           if(json_type(item, '$.Lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), item ->> '$.Lon', NULL)::DOUBLE AS lon
    FROM (
        SELECT response_id, polled_at, unnest(items) AS item, unnest(range(len(items))) AS item_no
        FROM (SELECT *, json_extract(body, '$.result[*]') AS items FROM answers WHERE kind = 'good')
    )
    WHERE json_type(item) = 'OBJECT'
),
deviations AS (
    WITH pooled_fixes AS (
        SELECT vehicle_number, try_cast(ping_time AS TIMESTAMP) AS t, lat, lon, line, brigade
        FROM (SELECT * FROM pings UNION ALL BY NAME SELECT * FROM roadworks_pings)
        WHERE vehicle_number IS NOT NULL AND lat BETWEEN 51 AND 54 AND lon BETWEEN 19 AND 23 AND t IS NOT NULL
          AND regexp_full_match(ping_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
          AND ping_time NOT LIKE '0000%'
        QUALIFY row_number() OVER (PARTITION BY vehicle_number, t ORDER BY lat, lon, line, brigade) = 1
    ),
    flagged AS (
        SELECT *, floor(lat * 1000) AS y, floor(lon * 500) AS x, date_diff('second', lag(t) OVER w, t) AS secs,
               6371000 * sqrt((radians(lon - lag(lon) OVER w) * cos(radians((lat + lag(lat) OVER w) / 2))) ** 2
                              + radians(lat - lag(lat) OVER w) ** 2) AS metres,
               secs IS NULL OR secs > 1800 OR line IS DISTINCT FROM lag(line) OVER w
                   OR brigade IS DISTINCT FROM lag(brigade) OVER w AS begins
        FROM pooled_fixes WINDOW w AS (PARTITION BY vehicle_number ORDER BY t)
    ),
    on_duty AS (
        SELECT *, sum(begins::INT) OVER w AS duty, lead(begins, 1, true) OVER w AS ends
        FROM flagged WINDOW w AS (PARTITION BY vehicle_number ORDER BY t) QUALIFY line <> ''
    ),
    usual_cells AS (
        SELECT line, y, x, true AS usual
        FROM (
            SELECT DISTINCT line, vehicle_number, duty, y + dy AS y, x + dx AS x
            FROM (SELECT *, unnest([-1, 0, 1]) AS dx FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM on_duty))
        ) JOIN (SELECT line, count(*) AS duties FROM on_duty WHERE begins GROUP BY line) USING (line)
        GROUP BY line, y, x, duties HAVING 5 * count(*) >= duties
    ),
    stretches AS (
        SELECT *, count(usual) OVER w AS stretch, lag(usual) OVER w IS NULL AS continues
        FROM on_duty LEFT JOIN usual_cells USING (line, y, x)
        WINDOW w AS (PARTITION BY vehicle_number, duty ORDER BY t)
    )
    SELECT vehicle_number, min(t) AS start_time, max(t) AS end_time, line, brigade, arg_min(lat, t) AS lat,
           arg_min(lon, t) AS lon, count(*) AS fixes,
           coalesce(sum(metres) FILTER (continues AND metres / secs <= 30), 0) / 1000 AS dist_km,
           NOT bool_or(ends) AS rejoined
    FROM stretches WHERE usual IS NULL
    GROUP BY vehicle_number, duty, stretch, line, brigade HAVING count(*) >= 3 AND NOT bool_or(begins)
)
