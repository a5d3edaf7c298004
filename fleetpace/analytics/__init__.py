"""DataFrame functions for fleet, line, weather and data quality analytics."""
