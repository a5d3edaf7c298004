"""Readers for the legacy archive layout: ``yyyyMMdd.avro`` for segments and ``yyyy/yyyy.csv`` for weather."""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpace import schemas
from fleetpace.functions.clock import clock_time
from fleetpace.operators.feed import FEED_FIELD_NAMES
from fleetpace.sources.folders import Location
from fleetpace.sources.formats import AVRO

# Map segment columns to their field names in the legacy datasets.
SEGMENT_FIELDS = {
    **FEED_FIELD_NAMES,
    "prev_time": "PrevTime",
    "prev_lon": "PrevLon",
    "prev_lat": "PrevLat",
    "delta_time_s": "DeltaTime_s",
    "delta_dist_m": "DeltaDist_m",
    "speed_instant_mps": "SpeedInstant_mps",
}


def list_segment_days(spark: SparkSession, archive_dir: str) -> list[str]:
    """List the days with a dataset directly under ``archive_dir``, excluding backups in subdirectories."""
    return [
        name[:8]
        for name in Location(spark, archive_dir).names()
        if re.fullmatch(r"\d{8}\.avro", name)
    ]


def list_weather_files(spark: SparkSession, archive_dir: str) -> dict[str, str]:
    """Return the weather file paths, keyed by year."""
    root = Location(spark, archive_dir)
    files_by_year = {
        name: root / name / f"{name}.csv"
        for name in root.names()
        if re.fullmatch(r"\d{4}", name)
    }
    return {year: file.path for year, file in files_by_year.items() if file.exists()}


def _conform_to_segment_schema(
    df: DataFrame, time_zone: str, source_path: str
) -> DataFrame:
    source_fields = {name.lower(): (name, dtype) for name, dtype in df.dtypes}

    def resolve_column(field: str) -> Column:
        if field.lower() not in source_fields:
            raise ValueError(f"{source_path} lacks the field {field}")
        name, dtype = source_fields[field.lower()]
        if dtype == "timestamp":
            return F.convert_timezone(
                F.lit("UTC"), F.lit(time_zone), clock_time(F.unix_seconds(name))
            )
        return F.col(name)

    columns = {
        column: resolve_column(field) for column, field in SEGMENT_FIELDS.items()
    }
    columns["service_day"] = F.regexp_extract(
        "_metadata.file_path", r".*/(\d{8})\.avro(/|$)", 1
    )
    target_schema = StructType.fromDDL(schemas.SEGMENTS_SCHEMA)
    return df.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    )


def read_segments(
    spark: SparkSession, archive_dir: str, days: Iterable[str], time_zone: str
) -> DataFrame:
    """Read the segments for ``days`` with one scan per distinct schema, matching field names case-insensitively.

    Timestamps stored as instants are converted back to local time in ``time_zone``.
    """
    paths_by_schema = defaultdict(list)
    for dataset in (Location(spark, f"{archive_dir}/{day}.avro") for day in days):
        if dataset.any_data_file():
            paths_by_schema[AVRO.reader(spark).load(dataset.path).schema].append(
                dataset.path
            )
    dfs = [
        _conform_to_segment_schema(
            AVRO.reader(spark).schema(schema).load(paths), time_zone, paths[0]
        )
        for schema, paths in paths_by_schema.items()
    ]
    return reduce(
        DataFrame.unionByName,
        dfs,
        AVRO.reader(spark).schema(schemas.SEGMENTS_SCHEMA).load([]),
    )
