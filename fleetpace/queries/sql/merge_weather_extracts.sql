SELECT obs_date, obs_hour, * EXCLUDE (obs_date, obs_hour)
FROM (SELECT * FROM weather_extracts UNION ALL BY NAME SELECT * FROM weather_hours)
WHERE obs_date IS NOT NULL AND obs_hour BETWEEN 0 AND 23
QUALIFY row_number() OVER (
    PARTITION BY obs_date, obs_hour
    ORDER BY extracted_at DESC, temp_c DESC, dwpt DESC, rhum DESC, prcp DESC, snow DESC, wdir DESC, wspd DESC,
             wpgt DESC, pres DESC, tsun DESC, coco DESC, wind DESC
) = 1
