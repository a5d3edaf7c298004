-- Summer time runs, on the local clock, from 03:00 on March's last Sunday to 03:00 on October's.
WITH in_utc AS (
    SELECT *, make_date(year(t), 3, 31) AS march, make_date(year(t), 10, 31) AS october,
           t - to_hours(if(t >= march - dayofweek(march)::INT + INTERVAL 3 HOUR
                           AND t < october - dayofweek(october)::INT + INTERVAL 3 HOUR, 2, 1)) AS utc
    FROM plain_segments
),
codes AS (
    SELECT obs_date + to_hours(obs_hour) AS since, max(coco) AS code FROM weather_hours
    WHERE coco IS NOT NULL AND obs_date IS NOT NULL AND obs_hour BETWEEN 0 AND 23 GROUP BY ALL
)
SELECT service_day, line, if(utc <= since + INTERVAL 180 MINUTE, code, NULL) AS coco, count(*) AS segments,
       sum(metres) / 1000 AS total_dist_km, sum(secs) / 3600 AS total_time_h,
       total_dist_km / nullif(total_time_h, 0) AS avg_speed_kmph
FROM in_utc ASOF LEFT JOIN codes ON utc >= since GROUP BY 1, 2, 3
