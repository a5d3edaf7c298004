WITH RECURSIVE served AS (SELECT DISTINCT line, vehicle_number FROM pings WHERE line <> '' AND vehicle_number <> ''),
links AS (SELECT DISTINCT a.line, b.line AS other FROM served a JOIN served b USING (vehicle_number)),
reach(line, other) AS (
    SELECT line, other FROM links
    UNION
    SELECT reach.line, links.other FROM reach JOIN links ON reach.other = links.line
)
SELECT reach.line, min(other) AS group_line, count(DISTINCT other) AS group_lines,
       count(DISTINCT vehicle_number) AS group_vehicles
FROM reach JOIN served ON other = served.line GROUP BY 1
