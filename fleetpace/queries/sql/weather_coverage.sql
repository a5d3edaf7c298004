SELECT service_day, hour_start, n AS pings, count(obs_date) AS weather_rows, n * weather_rows AS joined_rows,
       CASE weather_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'single' ELSE 'repeated' END AS coverage
FROM (SELECT service_day, date_trunc('hour', t) AS hour_start, count(*) AS n FROM plain_pings GROUP BY ALL)
LEFT JOIN weather_hours
  ON year(obs_date) = left(service_day, 4)::INT AND month(obs_date) = month(hour_start)
 AND day(obs_date) = day(hour_start) AND obs_hour = hour(hour_start)
GROUP BY service_day, hour_start, n
