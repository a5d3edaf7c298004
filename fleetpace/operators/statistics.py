"""Daily distance, time and speed of vehicles and lines, overall and by weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.measures import overall_kmph, total_hours, total_km
from fleetpace.operators.skew import join_lookup
from fleetpace.operators.weather_join import (
    key_by_calendar_hour,
    with_calendar_hour,
    with_rain,
)
from fleetpace.session import materialize

VEHICLE_KEY = ("service_day", "line", "vehicle_number", "brigade")
LINE_KEY = ("service_day", "line")
_MOVEMENT_COLUMNS = ("delta_dist_m", "delta_time_s")


def travel_totals() -> list[Column]:
    """Return aggregates for total distance, total time and average speed. Each sum ignores nulls independently."""
    return [
        total_km().alias("total_dist_km"),
        total_hours().alias("total_time_h"),
        overall_kmph().alias("avg_speed_kmph"),
    ]


def aggregate_hourly_movement(segments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pre-aggregate distance, time and any ``extra_aggs`` per vehicle key and ``calendar_hour`` for the statistics."""
    by_hour = with_calendar_hour(segments).groupBy(*VEHICLE_KEY, "calendar_hour")
    return by_hour.agg(
        *(F.sum(name).alias(name) for name in _MOVEMENT_COLUMNS), *extra_aggs
    )


def join_movement_weather(
    hourly: DataFrame, weather: DataFrame, conditions: Sequence[str]
) -> DataFrame:
    """Join :func:`aggregate_hourly_movement` output to each hour's ``conditions`` (weather columns or ``rain``).

    Movement is counted once per matching weather row. Duplicate readings are collapsed into a
    multiplier, so a heavily duplicated hour does not cause join fan-out.
    """
    if "rain" in conditions:
        weather = with_rain(weather)
    readings = (
        key_by_calendar_hour(weather)
        .groupBy("calendar_hour", *conditions)
        .agg(F.count("*").alias("copies"))
    )
    joined = join_lookup(hourly, materialize(readings), ["calendar_hour"])
    return joined.withColumns(
        {name: F.col(name) * F.col("copies") for name in _MOVEMENT_COLUMNS}
    ).drop("copies")


def vehicle_stats(movement: DataFrame, *conditions: str) -> DataFrame:
    """Compute totals of raw or pre-aggregated segments per day, line, vehicle, brigade and ``conditions``."""
    return movement.groupBy(*VEHICLE_KEY, *conditions).agg(*travel_totals())


def vehicle_weather_stats(
    segments: DataFrame, weather: DataFrame, condition: str
) -> DataFrame:
    """Compute :func:`vehicle_stats` grouped by one weather condition, such as ``coco``, ``wind`` or ``rain``."""
    return vehicle_stats(
        join_movement_weather(
            aggregate_hourly_movement(segments), weather, [condition]
        ),
        condition,
    )


def _mean_vehicle_speed() -> Column:
    """Return the unweighted mean vehicle speed, excluding parked vehicles so they do not lower the line average."""
    return F.avg(F.nullifzero("avg_speed_kmph")).alias("avg_speed_line_kmph")


def line_stats(vehicles: DataFrame) -> DataFrame:
    """Aggregate :func:`vehicle_stats` output into daily totals and mean speed per line."""
    return vehicles.groupBy(*LINE_KEY).agg(
        F.sum("total_dist_km").alias("total_dist_line_km"),
        F.sum("total_time_h").alias("total_time_line_h"),
        _mean_vehicle_speed(),
    )


def line_rain_stats(vehicles_by_rain: DataFrame) -> DataFrame:
    """Aggregate :func:`vehicle_stats` output into total distance and vehicle averages per day, line and ``rain``."""
    return vehicles_by_rain.groupBy(*LINE_KEY, "rain").agg(
        F.sum("total_dist_km").alias("total_dist_line_km"),
        F.avg("total_dist_km").alias("avg_dist_line_km"),
        F.avg("total_time_h").alias("avg_time_line_h"),
        _mean_vehicle_speed(),
    )
