WITH flagged AS (
    SELECT *, date_diff('second', lag(t) OVER (PARTITION BY vehicle_number ORDER BY t), t) > 300 AS begins
    FROM fresh_pings WHERE vehicle_number IS NOT NULL
)
SELECT vehicle_number, min(t) AS first_time, max(t) AS last_time, count(*) AS pings,
       count(DISTINCT line) AS lines_served
FROM (SELECT *, sum(if(begins, 1, 0)) OVER (PARTITION BY vehicle_number ORDER BY t) AS session_no FROM flagged)
GROUP BY vehicle_number, session_no
