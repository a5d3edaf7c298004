SELECT vehicle_number, leg_date, dist_km, sum(dist_km) OVER w AS odometer_km, lines_served,
       (leg_date - lag(leg_date) OVER w - 1)::INT AS idle_days
FROM (
    SELECT vehicle_number, t::DATE AS leg_date, sum(metres) / 1000 AS dist_km, count(DISTINCT line) AS lines_served
    FROM legs GROUP BY ALL
)
WINDOW w AS (PARTITION BY vehicle_number ORDER BY leg_date)
