"""Normalize position reports to a common schema and filter out invalid or stale ones."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpace.functions.clock import clock_seconds, parse_timestamp, seconds

MAX_INGESTION_DELAY_S = 600


def _coordinate_candidates(pings: DataFrame, coordinate: str) -> dict[str, Column]:
    """Return a coordinate's candidate sources in order of preference: its union members, or the column itself."""
    data_type = pings.schema[coordinate].dataType
    if isinstance(data_type, StructType):
        # Cast each member separately, since coercing float and int to a common type would lose precision.
        return {
            member: F.col(coordinate)[member].cast("double")
            for member in sorted(data_type.names)
        }
    return {"plain": F.col(coordinate).cast("double")}


def repair_coordinates(pings: DataFrame) -> DataFrame:
    """Cast ``lat`` and ``lon`` to double from any numeric type or an Avro union."""
    return pings.withColumns(
        {
            name: F.coalesce(*_coordinate_candidates(pings, name).values())
            for name in ("lat", "lon")
        }
    )


def with_lon_source(pings: DataFrame) -> DataFrame:
    """Add ``lon_source``: ``plain``, the union member that holds the longitude, or ``missing``."""
    sources = [
        F.when(value.isNotNull(), source)
        for source, value in _coordinate_candidates(pings, "lon").items()
    ]
    return pings.withColumn("lon_source", F.coalesce(*sources, F.lit("missing")))


def union_pings(*batches: DataFrame) -> DataFrame:
    """Union batches whose coordinate types or column order may differ, keeping duplicates."""
    return reduce(DataFrame.unionByName, map(repair_coordinates, batches))


def vehicle_date_keys() -> list[Column]:
    """Return cheap grouping keys for counting pings: the vehicle and the date prefix of the unparsed timestamp."""
    return [F.col("vehicle_number"), F.substring("ping_time", 1, len("yyyy-MM-dd"))]


def parse_ping_times(pings: DataFrame) -> DataFrame:
    """Parse ``ping_time``, drop pings where it is invalid, and add its value in seconds as ``clock_s``."""
    # Spark inlines a plain expression into every filter on it. Wrapping it in a generator parses each string once.
    parsed = pings.withColumn(
        "ping_time", F.explode(F.array(parse_timestamp("ping_time")))
    )
    return parsed.filter("ping_time IS NOT NULL").withColumn(
        "clock_s", clock_seconds("ping_time")
    )


def filter_fresh_pings(pings: DataFrame) -> DataFrame:
    """Parse timestamps and keep pings ingested between zero and ten minutes after their event time."""
    event_time = F.col("ping_time")
    return parse_ping_times(pings).filter(
        F.col("landed_at").between(
            event_time, event_time + seconds(MAX_INGESTION_DELAY_S)
        )
    )
