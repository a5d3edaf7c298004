SELECT service_day AS report_day, line, avg(nullif(mps, 0)) AS avg_speed_line_mps
FROM (
    SELECT service_day, line, vehicle_number, brigade, sum(metres) / nullif(sum(secs), 0) AS mps
    FROM all_segments GROUP BY ALL
)
GROUP BY ALL
