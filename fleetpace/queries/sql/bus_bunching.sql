WITH kept AS (
    SELECT *, date_trunc('minute', t) AS clock_minute FROM legs WHERE line IS NOT NULL AND mps >= 0.5
    QUALIFY row_number() OVER (PARTITION BY vehicle_number, date_trunc('minute', t) ORDER BY t DESC) = 1
)
SELECT line, t::DATE AS leg_date, count(*) AS vehicle_minutes, count(*) FILTER (bunched) AS bunched_minutes
FROM (
    SELECT line, a.vehicle_number, a.t, bool_or(
        a.vehicle_number <> b.vehicle_number
        AND (a.lat - a.prev_lat) * (b.lat - b.prev_lat) + (a.lon - a.prev_lon) * (b.lon - b.prev_lon) > 0
        AND 6371000 * sqrt((radians(a.lon - b.lon) * cos(radians((a.lat + b.lat) / 2))) ** 2
                           + radians(a.lat - b.lat) ** 2) <= 200) AS bunched
    FROM kept a JOIN kept b USING (line, clock_minute) GROUP BY ALL
)
GROUP BY 1, 2
