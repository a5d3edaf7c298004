SELECT hour_start, count(kind) AS responses, count(*) FILTER (kind = 'broken') AS broken,
       count(*) FILTER (kind = 'refused') AS refused, count(*) FILTER (kind = 'no_items') AS no_items,
       count(*) FILTER (kind = 'good') AS good, coalesce(sum(objects), 0)::BIGINT AS positions
FROM (
    SELECT unnest(generate_series(date_trunc('hour', min(polled_at)), max(polled_at), INTERVAL 1 HOUR)) AS hour_start
    FROM answers
)
LEFT JOIN answers ON hour_start = date_trunc('hour', polled_at)
LEFT JOIN (SELECT response_id, count(*) AS objects FROM feed_reports GROUP BY ALL) USING (response_id)
GROUP BY hour_start
