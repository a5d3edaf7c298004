"""Archive of raw position reports, with one directory of Avro files per service day."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from fleetpace.operators.feed import FEED_FIELD_NAMES
from fleetpace.sources.folders import Location
from fleetpace.sources.formats import AVRO

_DAY_DIR_PATTERN = re.compile(r"(?:service_day=)?(\d{8})")
_FILE_DAY_EXPR = (
    "right(substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1), 8)"
)

# The files keep the feed's original field names. The last three fields are ingestion metadata.
_FILE_SCHEMA = (
    "Lines string, VehicleNumber string, Brigade string, Time string, Lat double, Lon double, "
    "landed_at timestamp_ntz, response_id bigint, item_no int"
)
_AVRO_TYPES = {
    "bigint": "long",
    "timestamp_ntz": {"type": "long", "logicalType": "local-timestamp-micros"},
}


def _to_avro_schema(schema: StructType) -> str:
    """Convert a Spark schema to an Avro record schema with nullable fields, mapping structs to unions."""
    fields = []
    for field in schema:
        members = (
            field.dataType.fields if isinstance(field.dataType, StructType) else [field]
        )
        type_names = [member.dataType.simpleString() for member in members]
        union = [
            "null",
            *(_AVRO_TYPES.get(type_name, type_name) for type_name in type_names),
        ]
        fields.append({"name": field.name, "type": union, "default": None})
    return json.dumps({"type": "record", "name": "ping", "fields": fields})


class PingArchive:
    """Append-only archive of daily directories named ``service_day=yyyyMMdd`` or just ``yyyyMMdd``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _folders(self) -> dict[str, str]:
        """Map each daily directory path to its service day."""
        matches = map(
            _DAY_DIR_PATTERN.fullmatch, Location(self.spark, self.path).names()
        )
        return {f"{self.path}/{match[0]}": match[1] for match in matches if match}

    def days(self) -> list[str]:
        return sorted(set(self._folders().values()))

    def fingerprints(self, days: Iterable[str]) -> dict[str, str]:
        """Return a fingerprint per day that changes whenever a file is added for that day."""
        summaries = {day: [] for day in days}
        for path, day in self._folders().items():
            if day in summaries:
                summaries[day].append(Location(self.spark, path).content_summary())
        return {
            day: "; ".join(parts) or "no folder" for day, parts in summaries.items()
        }

    def append(self, pings_df: DataFrame) -> None:
        """Append ``pings_df`` to the archive, preserving its column types."""
        renamed_df = pings_df.withColumnsRenamed(FEED_FIELD_NAMES)
        writer = AVRO.writer(renamed_df).option(
            "avroSchema", _to_avro_schema(renamed_df.drop("service_day").schema)
        )
        writer.partitionBy("service_day").mode("append").save(self.path)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the pings for ``days`` (all if None). Empty or missing directories yield no rows.

        Avro resolves each file against the declared schema: fields match by name, missing fields are null,
        and coordinates of any numeric type, or union of numeric types, are widened to doubles.
        """
        requested_days = None if days is None else set(days)
        paths = [
            path
            for path, day in self._folders().items()
            if requested_days is None or day in requested_days
        ]
        hive_paths = [
            path for path in paths if path.startswith(f"{self.path}/service_day=")
        ]
        reader = self._reader(f"{_FILE_SCHEMA}, service_day string")
        pings_df = (
            reader.load(hive_paths, basePath=self.path)
            if hive_paths
            else reader.load([])
        )
        # Parsing the day from each row's file path doubles the scan cost, so only do it for non-Hive-style paths.
        if non_hive_paths := sorted(set(paths).difference(hive_paths)):
            non_hive_df = (
                self._reader(_FILE_SCHEMA)
                .load(non_hive_paths)
                .selectExpr("*", f"{_FILE_DAY_EXPR} AS service_day")
            )
            pings_df = pings_df.unionByName(non_hive_df)
        renamed_df = pings_df.withColumnsRenamed(
            {field: column for column, field in FEED_FIELD_NAMES.items()}
        )
        return renamed_df.select(
            "service_day", "landed_at", *FEED_FIELD_NAMES, "response_id", "item_no"
        )

    def _reader(self, schema: str) -> DataFrameReader:
        avro_schema = _to_avro_schema(StructType.fromDDL(_FILE_SCHEMA))
        return AVRO.reader(self.spark).schema(schema).option("avroSchema", avro_schema)
