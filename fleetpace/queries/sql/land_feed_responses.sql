SELECT * EXCLUDE (polled_at) FROM feed_reports
