WITH readings AS (
    SELECT *, coalesce(prcp > 0, false) AS rain,
           CASE WHEN coco <= 2 THEN 1 WHEN coco <= 5 THEN 2 WHEN coco > 5 THEN 3 ELSE 0 END AS band
    FROM weather_extracts WHERE obs_date IS NOT NULL AND obs_hour BETWEEN 0 AND 23
),
latest AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY obs_date, obs_hour
        ORDER BY extracted_at DESC, temp_c DESC, dwpt DESC, rhum DESC, prcp DESC, snow DESC, wdir DESC, wspd DESC,
                 wpgt DESC, pres DESC, tsun DESC, coco DESC, wind DESC
    ) = 1
)
SELECT (older.extracted_at::DATE - obs_date)::INT AS age_days, count(*) AS readings,
       avg(abs(older.temp_c - latest.temp_c)) AS temp_error_c,
       count(*) FILTER (older.rain <> latest.rain) AS rain_changed,
       count(*) FILTER (older.band <> latest.band) AS band_changed
FROM (SELECT DISTINCT obs_date, obs_hour, extracted_at, temp_c, prcp, coco, rain, band FROM readings) older
JOIN latest USING (obs_date, obs_hour)
WHERE older.extracted_at < latest.extracted_at GROUP BY 1
