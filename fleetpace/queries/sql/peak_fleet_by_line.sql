SELECT t::DATE AS fix_date, line, count(DISTINCT vehicle_number) AS vehicles, count(DISTINCT slot) AS active_slots,
       max(running) AS peak_vehicles, first(slot ORDER BY running DESC, slot) AS peak_start
FROM (
    SELECT *, count(DISTINCT vehicle_number) OVER (PARTITION BY line, slot) AS running
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, t) AS slot FROM fixes)
)
GROUP BY 1, 2
