WITH accepted AS (
    SELECT * FROM plain_pings
    WHERE vehicle_number IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND t <= landed_at
    QUALIFY coalesce(t > max(t) OVER (PARTITION BY service_day, vehicle_number ORDER BY landed_at, t, lat, lon, line
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT *, delta_dist_m / delta_time_s AS speed_instant_mps
FROM (
    SELECT service_day, vehicle_number, t AS ping_time, line, lat, lon,
           date_diff('second', lag(t) OVER w, t) AS delta_time_s,
           6371000 * sqrt((radians(lon - lag(lon) OVER w) * cos(radians((lat + lag(lat) OVER w) / 2))) ** 2
                          + radians(lat - lag(lat) OVER w) ** 2) AS delta_dist_m
    FROM accepted WINDOW w AS (PARTITION BY service_day, vehicle_number ORDER BY t)
)
