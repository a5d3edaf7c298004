"""Models trained on Spark. Only coefficients and centroids are collected to the driver."""
