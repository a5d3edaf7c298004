WITH earlier AS (
    SELECT service_day, line, count(*) AS segments,
           sum(6371 * sqrt((radians(lon - prev_lon) * cos(radians((lat + prev_lat) / 2))) ** 2
                           + radians(lat - prev_lat) ** 2)) AS km
    FROM (
        SELECT *, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
        FROM parsed_pings WHERE landed_at < '2023-01-02 00:10:00'
        WINDOW w AS (PARTITION BY service_day, vehicle_number
                     ORDER BY t NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, line NULLS FIRST, brigade NULLS FIRST)
    )
    GROUP BY ALL
),
later AS (SELECT service_day, line, count(*) AS segments, sum(metres) / 1000 AS km FROM all_segments GROUP BY ALL)
SELECT later.service_day, later.line,
       later.service_day IN (SELECT service_day FROM all_pings WHERE landed_at >= '2023-01-02 00:10:00') AS rebuilt,
       coalesce(earlier.segments, 0) AS segments_before, later.segments AS segments_after,
       earlier.km AS dist_before_km, later.km AS dist_after_km
FROM later LEFT JOIN earlier ON later.service_day = earlier.service_day AND later.line IS NOT DISTINCT FROM earlier.line
