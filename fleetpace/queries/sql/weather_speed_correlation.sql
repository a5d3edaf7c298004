SELECT line, factor, count(x) AS n,
       if(n >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT speed) FILTER (x IS NOT NULL) > 1,
          corr(speed, x), NULL) AS correlation
FROM (
    SELECT line, sum(metres) / sum(secs) AS speed, unnest(['prcp', 'wspd', 'temp_c', 'coco']) AS factor,
           unnest([prcp, wspd, temp_c, coco]) AS x
    FROM legs_in_weather GROUP BY line, date_trunc('hour', t), prcp, wspd, temp_c, coco
)
GROUP BY line, factor
