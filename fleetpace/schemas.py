"""Input table schemas. Identifiers are strings, and timestamps have no time zone."""

WEATHER_MEASURE_TYPES = {
    "temp_c": "double",
    "dwpt": "double",
    "rhum": "double",
    "prcp": "double",
    "snow": "double",
    "wdir": "double",
    "wspd": "double",
    "wpgt": "double",
    "pres": "double",
    "tsun": "double",
    "coco": "double",
    "wind": "string",
}
WEATHER_MEASURES = tuple(WEATHER_MEASURE_TYPES)
WEATHER_HOUR_TYPES = {"obs_date": "date", "obs_hour": "int", **WEATHER_MEASURE_TYPES}

# Columns in a single position report from a vehicle tracker.
REPORT_COLUMNS = ("line", "vehicle_number", "brigade", "ping_time", "lat", "lon")


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


LABEL_FIELDS = "line string, vehicle_number string, brigade string"
REPORT_FIELDS = f"{LABEL_FIELDS}, ping_time string, lat double, lon double"
MOVEMENT_FIELDS = "delta_time_s bigint, delta_dist_m double, speed_instant_mps double"
TOTALS_FIELDS = "total_dist_km double, total_time_h double, avg_speed_kmph double"

PINGS_SCHEMA = f"service_day string, landed_at timestamp_ntz, {REPORT_FIELDS}"
DRIFTED_PINGS_SCHEMA = (
    f"service_day string, landed_at timestamp_ntz, {LABEL_FIELDS}, ping_time string, lat double, "
    "lon struct<member0: float, member1: int>"
)
SEGMENTS_SCHEMA = (
    f"service_day string, {LABEL_FIELDS}, ping_time timestamp_ntz, lat double, lon double, "
    f"prev_time timestamp_ntz, prev_lat double, prev_lon double, {MOVEMENT_FIELDS}"
)
FEED_RESPONSES_SCHEMA = "response_id bigint, polled_at timestamp_ntz, payload string"
STATION_OBSERVATIONS_SCHEMA = (
    f"station string, observed_at timestamp_ntz, {to_ddl(WEATHER_MEASURE_TYPES)}"
)
WEATHER_HOURS_SCHEMA = to_ddl(WEATHER_HOUR_TYPES)
WEATHER_EXTRACTS_SCHEMA = f"extracted_at timestamp_ntz, {WEATHER_HOURS_SCHEMA}"
VEHICLE_REPORTS_SCHEMA = (
    f"report_day string, {LABEL_FIELDS}, coco double, {TOTALS_FIELDS}"
)
LINE_REPORTS_SCHEMA = "report_day string, line string, avg_speed_line_mps double"
STORED_CELLS_SCHEMA = "store_table string, row_key string, cell_name string, cell_value string, written_at timestamp_ntz"

TABLE_SCHEMAS = {
    "pings": PINGS_SCHEMA,
    "drifted_pings": DRIFTED_PINGS_SCHEMA,
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "station_observations": STATION_OBSERVATIONS_SCHEMA,
    "weather_hours": WEATHER_HOURS_SCHEMA,
    "weather_extracts": WEATHER_EXTRACTS_SCHEMA,
    "vehicle_reports": VEHICLE_REPORTS_SCHEMA,
    "line_reports": LINE_REPORTS_SCHEMA,
    "stored_cells": STORED_CELLS_SCHEMA,
    "roadworks_pings": PINGS_SCHEMA,
}
