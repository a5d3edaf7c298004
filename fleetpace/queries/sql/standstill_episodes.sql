WITH flagged AS (
    SELECT *, lag(t) OVER (PARTITION BY vehicle_number ORDER BY t) IS DISTINCT FROM prev_t AS begins
    FROM legs WHERE mps < 0.5
)
SELECT vehicle_number, min(prev_t) AS start_time, max(t) AS end_time,
       date_diff('second', start_time, end_time) AS duration_s, count(*) AS legs,
       last(line ORDER BY t) AS line, last(lat ORDER BY t) AS lat, last(lon ORDER BY t) AS lon
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY vehicle_number ORDER BY t) AS episode FROM flagged)
GROUP BY vehicle_number, episode HAVING duration_s >= 180
