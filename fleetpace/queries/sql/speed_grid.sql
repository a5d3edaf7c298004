SELECT floor(lat * 200)::INT AS cell_y, floor(lon * 200)::INT AS cell_x,
       CASE WHEN coco <= 2 THEN 'best' WHEN coco <= 5 THEN 'average' WHEN coco > 5 THEN 'worst'
            ELSE 'unknown' END AS band,
       count(*) AS legs, count(DISTINCT vehicle_number) AS vehicles, 3.6 * sum(metres) / sum(secs) AS speed_kmph
FROM legs_in_weather GROUP BY ALL
