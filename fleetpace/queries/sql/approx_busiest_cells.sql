SELECT floor(lat * 200)::INT AS cell_y, floor(lon * 200)::INT AS cell_x, count(*) AS pings,
       (sum(count(*)) OVER ())::BIGINT AS total_pings
FROM plain_pings WHERE lat BETWEEN 51 AND 54 AND lon BETWEEN 19 AND 23
GROUP BY 1, 2 QUALIFY 1000 * count(*) >= 3 * total_pings
