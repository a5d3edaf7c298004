SELECT time_bucket(INTERVAL 5 MINUTE, t) - to_minutes(shift) AS window_start, line, count(*) AS pings,
       count(DISTINCT vehicle_number) AS vehicles
FROM (SELECT *, unnest([0, 5]) AS shift FROM fresh_pings) GROUP BY 1, 2
