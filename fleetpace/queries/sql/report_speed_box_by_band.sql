SELECT * EXCLUDE (figure) RENAME (series AS band) FROM boxes WHERE figure = 'report_speed_box_by_band'
