SELECT line, report_day, speed_mps, count(*) OVER w AS baseline_days, median(speed_mps) OVER w AS baseline_mps,
       coalesce(count(*) OVER w >= 3 AND speed_mps < 0.85 * median(speed_mps) OVER w, false) AS slowdown
FROM (
    SELECT line, report_day, avg(avg_speed_line_mps) AS speed_mps FROM line_reports
    WHERE line IS NOT NULL AND isfinite(avg_speed_line_mps) AND avg_speed_line_mps > 0 GROUP BY ALL
)
WINDOW w AS (PARTITION BY line ORDER BY strptime(report_day, '%Y%m%d')
             RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
