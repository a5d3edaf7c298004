SELECT t::DATE AS leg_date, line, count(*) AS legs, count(DISTINCT vehicle_number) AS vehicles,
       sum(metres) / 1000 AS dist_km, sum(secs) / 3600 AS time_h, dist_km / time_h AS speed_kmph
FROM legs GROUP BY 1, 2
