SELECT line, t::DATE AS leg_date, count(*) AS headways, avg(gap) AS mean_headway_s,
       sum(gap * gap) / (2 * sum(gap)) AS expected_wait_s
FROM (
    SELECT *, date_diff('second', lag(t) OVER (PARTITION BY line, t::DATE, origin, cell ORDER BY t), t) AS gap
    FROM (
        SELECT *, [floor(prev_lat * 100), floor(prev_lon * 100)] AS origin, [floor(lat * 100), floor(lon * 100)] AS cell
        FROM legs
    )
    WHERE line IS NOT NULL AND origin <> cell
)
WHERE gap BETWEEN 1 AND 3600 GROUP BY 1, 2
