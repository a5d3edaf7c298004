SELECT service_day, vehicle_number, ping_time, min(landed_at) AS first_landed_at,
       list_sort(list(DISTINCT landed_at))[5] AS alerted_at
FROM pings WHERE vehicle_number IS NOT NULL AND ping_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT landed_at) >= 5
