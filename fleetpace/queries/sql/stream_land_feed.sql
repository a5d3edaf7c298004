SELECT DISTINCT service_day, line, vehicle_number, brigade, ping_time, lat, lon FROM feed_reports
