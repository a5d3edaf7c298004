SELECT * RENAME (series AS band) FROM bins
