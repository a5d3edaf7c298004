SELECT observed_at::DATE AS obs_date, hour(observed_at)::INT AS obs_hour, * EXCLUDE (station, observed_at)
FROM station_observations
WHERE station = '12375' AND observed_at BETWEEN '2022-12-28 00:00:00' AND '2099-01-01 00:00:00'
