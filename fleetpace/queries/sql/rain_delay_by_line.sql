SELECT line, sum(metres) / 1000 AS wet_km, sum(secs) / 3600 AS wet_h,
       sum(metres / dry_mps) / 3600 AS dry_pace_h, wet_h - dry_pace_h AS lost_h
FROM (
    SELECT *, sum(metres) FILTER (prcp <= 0) OVER w / sum(secs) FILTER (prcp <= 0) OVER w AS dry_mps
    FROM legs_in_weather WINDOW w AS (PARTITION BY line, hour(t))
)
WHERE prcp > 0 AND dry_mps > 0 GROUP BY line
