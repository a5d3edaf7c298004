SELECT 'vehicle' AS report, * FROM vehicle_reports UNION ALL BY NAME SELECT 'line' AS report, * FROM line_reports
