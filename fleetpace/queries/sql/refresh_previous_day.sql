SELECT service_day, line, count(*) AS segments,
       count(*) FILTER (landed_at >= '2023-01-01 00:10:00') AS new_segments,
       sum(6371 * sqrt((radians(lon - prev_lon) * cos(radians((lat + prev_lat) / 2))) ** 2
                       + radians(lat - prev_lat) ** 2)) AS total_dist_line_km,
       sum(date_diff('second', prev_t, t)) / 3600 AS total_time_line_h
FROM (
    SELECT *, lag(t) OVER w AS prev_t, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
    FROM parsed_pings WHERE service_day = '20221231' AND landed_at < '2023-01-01 23:10:00'
    WINDOW w AS (PARTITION BY vehicle_number
                 ORDER BY t NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, line NULLS FIRST, brigade NULLS FIRST)
)
GROUP BY ALL
