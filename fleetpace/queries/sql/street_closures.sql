WITH RECURSIVE detours AS MATERIALIZED (
    SELECT *, floor(epoch(start_time) / 3600)::BIGINT AS h, floor(lat * 200)::BIGINT AS y, floor(lon * 200)::BIGINT AS x
    FROM deviations WHERE rejoined
),
reach(h, y, x, to_h, to_y, to_x) AS (
    SELECT h, y, x, h, y, x FROM detours
    UNION
    SELECT r.h, r.y, r.x, d.h, d.y, d.x
    FROM reach r JOIN detours d ON abs(d.h - to_h) <= 1 AND abs(d.y - to_y) <= 1 AND abs(d.x - to_x) <= 1
),
closures AS (SELECT h, y, x, min([to_h, to_y, to_x]) AS closure FROM reach GROUP BY h, y, x)
SELECT min(start_time) AS start_time, max(end_time) AS end_time, avg(lat) AS lat, avg(lon) AS lon,
       first(line ORDER BY detours.start_time, line) AS first_line, count(DISTINCT line) AS lines,
       count(DISTINCT vehicle_number) AS vehicles, count(*) AS detours, sum(dist_km) AS detour_km
FROM detours JOIN closures USING (h, y, x) GROUP BY closure HAVING count(DISTINCT vehicle_number) >= 3
