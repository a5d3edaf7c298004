SELECT CASE grouping(week_start, line, band) WHEN 0 THEN 'week_line_band' WHEN 1 THEN 'week_line'
            WHEN 3 THEN 'week' ELSE 'all' END AS grain,
       week_start, line, band, count(*) AS report_rows, sum(total_dist_km) AS dist_km, sum(total_time_h) AS time_h,
       dist_km / nullif(time_h, 0) AS speed_kmph
FROM (SELECT *, date_trunc('week', strptime(report_day, '%Y%m%d'))::DATE AS week_start FROM banded_reports)
WHERE isfinite(total_dist_km) AND isfinite(total_time_h)
GROUP BY ROLLUP (week_start, line, band) HAVING count(*) > 0
