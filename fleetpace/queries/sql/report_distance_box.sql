SELECT * EXCLUDE (figure, series) FROM boxes WHERE figure = 'report_distance_box'
