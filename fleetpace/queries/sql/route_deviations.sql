SELECT * FROM deviations
