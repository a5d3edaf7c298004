WITH spans AS (
    SELECT t::DATE AS fix_date, line, brigade, vehicle_number, min(t) AS since, max(t) AS until
    FROM fixes WHERE line <> '' AND brigade <> '' GROUP BY ALL
)
SELECT fix_date, line, brigade, a.vehicle_number AS vehicle_a, b.vehicle_number AS vehicle_b,
       greatest(a.since, b.since) AS overlap_start, least(a.until, b.until) AS overlap_end,
       date_diff('second', overlap_start, overlap_end) AS overlap_s
FROM spans a JOIN spans b USING (fix_date, line, brigade)
WHERE vehicle_a < vehicle_b AND overlap_s > 0
