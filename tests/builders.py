"""Test data builders. All vehicles, positions and readings are synthetic."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from fleetpace.functions.geo import METRES_PER_DEGREE
from fleetpace.operators.skew import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS

FORCE_SPLIT_SETTINGS = {
    MAX_GROUP_ROWS: "7",
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Europe/Warsaw",
}

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "struct<member0: float, member1: int>": pa.struct(
        [("member0", pa.float32()), ("member1", pa.int32())]
    ),
}


def make_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_arrow_table(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples in ``schema`` order or from dicts. Missing columns default to null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in re.findall(r"(\w+) (\w+(?:<.*>)?)", schema)
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_ping(
    vehicle: str | None,
    time: datetime,
    lat: float | None = 52.2,
    lon: float | None = 21.0,
    **overrides,
) -> dict:
    """Build a ping record, defaulting to line 180 and a 20-second ingestion delay."""
    landed_at = time + timedelta(seconds=20)
    labels = {"line": "180", "vehicle_number": vehicle, "brigade": "1"}
    ingestion_fields = {"service_day": f"{landed_at:%Y%m%d}", "landed_at": landed_at}
    return {
        **ingestion_fields,
        **labels,
        "ping_time": str(time),
        "lat": lat,
        "lon": lon,
        **overrides,
    }


def distance_metres(
    lat: float, other_lat: float, lon: float, other_lon: float
) -> float:
    scaled_delta_lon = (lon - other_lon) * math.cos(math.radians((lat + other_lat) / 2))
    return METRES_PER_DEGREE * math.hypot(scaled_delta_lon, lat - other_lat)


# One day with hand-computed results: 1000 has a duplicate ping and ends in an hour with no weather data, 1001 is parked,
# 1002 changes line, 1003 reports once in an hour of null readings, and 1004 has a malformed timestamp.
NEW_YEARS_EVE = "20221231"
NEW_YEARS_EVE_PINGS = [
    (
        NEW_YEARS_EVE,
        datetime(2022, 12, 31, 14),
        line,
        vehicle,
        brigade,
        f"2022-12-31 {time_of_day}:00",
        lat,
        lon,
    )
    for line, vehicle, brigade, time_of_day, lat, lon in [
        ("180", "1000", "1", "10:58", 52.2, 21.0),
        ("180", "1000", "1", "10:59", 52.205, 21.0),
        ("180", "1000", "1", "10:59", 52.205, 21.0),
        ("180", "1000", "1", "11:01", 52.205, 21.01),
        ("180", "1000", "1", "12:01", 52.3, 21.01),
        ("180", "1001", "02", "10:00", 52.25, 21.0),
        ("180", "1001", "02", "10:30", 52.25, 21.0),
        ("180", "1002", "3", "10:00", 52.1, 20.9),
        ("180", "1002", "3", "10:30", 52.2, 20.9),
        ("18", "1002", "1", "11:00", 52.25, 20.9),
        ("N01", "1003", "1", "13:00", 52.23, 21.05),
        ("18", "1004", "2", "noon", 52.0, 21.0),
        ("18", "1004", "2", "11:10", 52.01, 21.0),
        ("18", "1004", "2", "11:20", 52.02, 21.0),
    ]
]
NEW_YEARS_EVE_WEATHER = [
    {
        "obs_date": date(2022, 12, 31),
        "obs_hour": 10,
        "prcp": 0.0,
        "coco": 2.0,
        "wind": "low",
    },
    {
        "obs_date": date(2022, 12, 31),
        "obs_hour": 11,
        "prcp": 0.4,
        "coco": 7.0,
        "wind": "high",
    },
    {"obs_date": date(2022, 12, 31), "obs_hour": 13},
]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
