SELECT line, (row_number() OVER (PARTITION BY line ORDER BY round(km / time_h, 6), vehicle_number))::INT AS place,
       vehicle_number, time_h, km / time_h AS speed_kmph,
       sum(km) OVER (PARTITION BY line) / sum(time_h) OVER (PARTITION BY line) AS line_speed_kmph
FROM (
    SELECT line, vehicle_number, sum(total_dist_km) AS km, sum(total_time_h) AS time_h FROM vehicle_reports
    WHERE line IS NOT NULL AND vehicle_number IS NOT NULL AND isfinite(total_dist_km) AND isfinite(total_time_h)
      AND total_dist_km > 0 AND total_time_h > 0
    GROUP BY ALL
)
QUALIFY place <= 3
