SELECT line, count(*) AS hours_compared, avg(wet) AS wet_kmph, avg(dry) AS dry_kmph,
       wet_kmph / nullif(dry_kmph, 0) AS speed_ratio
FROM (
    SELECT line, hour(t),
           3.6 * sum(metres) FILTER (prcp > 0) / sum(secs) FILTER (prcp > 0) AS wet,
           3.6 * sum(metres) FILTER (prcp <= 0) / sum(secs) FILTER (prcp <= 0) AS dry
    FROM legs_in_weather GROUP BY 1, 2
)
WHERE wet IS NOT NULL AND dry IS NOT NULL GROUP BY line
