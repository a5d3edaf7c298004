WITH RECURSIVE placed AS (SELECT *, floor(lat * 2000)::INT AS y, floor(lon * 2000)::INT AS x FROM legs),
qualifying AS (
    SELECT y, x FROM placed GROUP BY y, x
    HAVING count(*) FILTER (mps < 0.5) >= 3 AND 2 * count(*) FILTER (mps < 0.5) >= count(*)
),
reach(y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM qualifying
    UNION
    SELECT r.y, r.x, q.y, q.x FROM reach r JOIN qualifying q ON abs(q.y - to_y) <= 1 AND abs(q.x - to_x) <= 1
),
sites AS (SELECT y, x, min([to_y, to_x]) AS site FROM reach GROUP BY y, x)
SELECT site[1] AS site_y, site[2] AS site_x, count(DISTINCT (y, x)) AS cells, sum(secs)::BIGINT AS standing_s,
       count(DISTINCT vehicle_number) AS vehicles
FROM placed JOIN sites USING (y, x) WHERE mps < 0.5 GROUP BY site
