"""Analytics for bus positions and hourly weather on Apache Spark."""

__version__ = "0.1.0"
