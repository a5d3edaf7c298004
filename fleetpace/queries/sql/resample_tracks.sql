SELECT vehicle_number, minute_at, line,
       prev_lat + (lat - prev_lat) * date_diff('second', prev_t, minute_at) / secs AS lat,
       prev_lon + (lon - prev_lon) * date_diff('second', prev_t, minute_at) / secs AS lon, mps AS speed_mps
FROM (SELECT *, unnest(generate_series(date_trunc('minute', prev_t), t, INTERVAL 1 MINUTE)) AS minute_at FROM legs)
WHERE minute_at > prev_t
