SELECT activity.*, observed_at IS NOT NULL AS has_weather, coco, wind, if(prcp > 0, 1, 0) AS rain
FROM (
    SELECT line, date_trunc('hour', t) AS hour_start, count(*) AS pings, count(DISTINCT vehicle_number) AS vehicles
    FROM fresh_pings GROUP BY 1, 2
) activity
LEFT JOIN station_observations ON station = '12375' AND observed_at = hour_start
