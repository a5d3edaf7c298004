SELECT service_day, count(*) AS pings, count(*) FILTER (drifted) AS drifted, count(DISTINCT vehicle_number) AS vehicles,
       count(*) - count(DISTINCT (line, vehicle_number, brigade, ping_time, lat, lon)) AS repeats,
       count(*) FILTER (t IS NULL) AS bad_time,
       count(*) FILTER (strftime(t, '%Y%m%d') <> service_day) AS off_day,
       count(*) FILTER (lat IS NULL OR lon IS NULL) AS no_position,
       count(lat + lon) FILTER (NOT (lat BETWEEN 51 AND 54 AND lon BETWEEN 19 AND 23)) AS outside_area,
       count(*) FILTER ('' IN (coalesce(line, ''), coalesce(vehicle_number, ''), coalesce(brigade, ''))) AS no_label,
       count(*) FILTER (landed_at >= strptime(service_day, '%Y%m%d') + INTERVAL '1 day 10 minutes') AS late
FROM parsed_pings GROUP BY service_day
