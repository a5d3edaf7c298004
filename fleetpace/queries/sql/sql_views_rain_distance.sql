SELECT service_day, line, count(DISTINCT (vehicle_number, brigade)) AS vehicle_brigades,
       coalesce(sum(metres) FILTER (rain IS NULL), 0) / 1000 AS total_dist_km,
       coalesce(sum(metres) FILTER (rain = 1), 0) / 1000 AS rain_dist_km
FROM (SELECT * FROM plain_segments UNION ALL BY NAME SELECT * FROM segments_in_weather WHERE scope = 'plain')
GROUP BY ALL
