WITH flagged AS (
    SELECT *, prev_t IS NULL OR secs > 1800 OR line IS DISTINCT FROM prev_line
              OR brigade IS DISTINCT FROM prev_brigade AS begins
    FROM steps
)
SELECT vehicle_number, min(t) AS start_time, max(t) AS end_time, line, brigade, count(*) AS fixes,
       coalesce(sum(metres) FILTER (NOT begins AND mps <= 30), 0) / 1000 AS dist_km
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY vehicle_number ORDER BY t) AS duty FROM flagged)
GROUP BY vehicle_number, duty, line, brigade
