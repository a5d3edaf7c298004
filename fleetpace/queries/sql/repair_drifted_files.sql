SELECT * EXCLUDE (drifted) FROM all_pings
