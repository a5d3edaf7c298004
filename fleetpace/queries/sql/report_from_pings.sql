SELECT service_day, CASE WHEN coco <= 2 THEN 'best' WHEN coco <= 5 THEN 'average' ELSE 'worst' END AS band,
       count(*) AS n, quantile_cont(avg_speed_kmph, 0.25) AS q1, quantile_cont(avg_speed_kmph, 0.5) AS median,
       quantile_cont(avg_speed_kmph, 0.75) AS q3
FROM vehicle_totals WHERE split = 'coco' AND coco IS NOT NULL AND avg_speed_kmph IS NOT NULL GROUP BY ALL
