WITH series AS (
    SELECT * FROM (
        SELECT station, unnest(generate_series(min(observed_at), max(observed_at), INTERVAL 1 HOUR)) AS observed_at
        FROM station_observations GROUP BY station
    ) LEFT JOIN (SELECT *, true AS listed FROM station_observations) USING (station, observed_at)
),
neighboured AS (
    SELECT *, last(temp_c IGNORE NULLS) OVER past AS t0, first(temp_c IGNORE NULLS) OVER future AS t1,
           date_diff('hour', max(observed_at) FILTER (temp_c IS NOT NULL) OVER past, observed_at) AS since,
           date_diff('hour', observed_at, min(observed_at) FILTER (temp_c IS NOT NULL) OVER future) AS until,
           last(coco IGNORE NULLS) OVER recent AS recent_coco, last(wind IGNORE NULLS) OVER recent AS recent_wind
    FROM series
    WINDOW past AS (PARTITION BY station ORDER BY observed_at),
           future AS (PARTITION BY station ORDER BY observed_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
           recent AS (PARTITION BY station ORDER BY observed_at ROWS 3 PRECEDING)
)
SELECT station, observed_at, listed IS NOT NULL AS observed,
       coalesce(temp_c, if(since + until <= 6, round(t0 + (t1 - t0) * since / (since + until), 6), NULL)) AS temp_c,
       prcp, recent_coco AS coco, recent_wind AS wind
FROM neighboured
