"""Statistics store with one typed Parquet table per layout, keyed by row key."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.layouts import ANY_TABLE, FIELDS, LAYOUTS, Layout, common_measures
from fleetpace.operators.records import with_other_table_fields
from fleetpace.schemas import to_ddl
from fleetpace.sources.partitioned import PartitionedTable

_DAY_DIGITS = 8
_DEFAULT_PARTITION = "other"
_EXTRA_CELLS_TYPE = "map<string, string>"


def _to_storage_format(records_df: DataFrame) -> DataFrame:
    """Add the storage columns. The partition depends only on the row key, not id fields, to co-locate equal keys."""
    day = F.regexp_substr("row_key", F.lit(rf"\A[0-9]{{{_DAY_DIGITS}}}"))
    if "extra_cells" not in records_df.columns:
        records_df = records_df.withColumn(
            "extra_cells", F.lit(None).cast(_EXTRA_CELLS_TYPE)
        )
    return records_df.withColumn("key_day", F.coalesce(day, F.lit(_DEFAULT_PARTITION)))


class RecordStore:
    """Tables partitioned by the date prefix of the row key and sorted by key within each file.

    This lets a prefix scan prune partitions and skip row groups. A table is created on its first write.
    Migrated cells with no matching column in their table are kept in ``extra_cells``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, layout: Layout) -> PartitionedTable:
        types = {"store_table": "string"} if layout is ANY_TABLE else {}
        types |= {"row_key": "string", **dict(FIELDS[name] for name in layout.families)}
        types |= {"extra_cells": _EXTRA_CELLS_TYPE, "key_day": "string"}
        return PartitionedTable(
            self.spark,
            f"{self.path}/{layout.name}",
            to_ddl(types),
            ["key_day"],
            sort_by=["row_key"],
        )

    def upsert(
        self, layout: Layout, records_df: DataFrame, days: Sequence[str] | None = None
    ) -> None:
        """Upsert records by row key. ``days`` lists the partitions in ``records_df``, if known."""
        keys = ["store_table", "row_key"] if layout is ANY_TABLE else ["row_key"]
        self.table(layout).upsert(_to_storage_format(records_df), keys, days)

    def replace_days(
        self, layout: Layout, records_df: DataFrame, days: Iterable[str]
    ) -> None:
        """Replace all records for ``days`` with ``records_df``."""
        self.table(layout).replace(_to_storage_format(records_df), days)

    def read(self, layout: Layout, days: Iterable[str] | None = None) -> DataFrame:
        return self.table(layout).read(days).drop("key_day")

    def scan(self, layout: Layout, prefix: str) -> DataFrame:
        """Return the records whose row key starts with the literal ``prefix``."""
        day_prefix = prefix[:_DAY_DIGITS]
        days = [
            day for day in self.table(layout).partitions() if day.startswith(day_prefix)
        ]
        if not re.fullmatch(rf"[0-9]{{{_DAY_DIGITS}}}", day_prefix):
            days.append(_DEFAULT_PARTITION)
        return self.read(layout, days).filter(F.col("row_key").startswith(prefix))

    def read_all(
        self, layouts: Iterable[Layout] = (ANY_TABLE, *LAYOUTS.values())
    ) -> DataFrame:
        """Union the tables of ``layouts``, with common ``dist_km``, ``time_h`` and ``speed_kmph`` columns."""
        dfs = []
        for layout in layouts:
            measures = {
                name: F.col(FIELDS[field].column)
                for name, field in common_measures(layout).items()
            }
            records_df = with_other_table_fields(self.read(layout), layout).withColumns(
                measures
            )
            dfs.append(
                records_df
                if layout is ANY_TABLE
                else records_df.withColumn("store_table", F.lit(layout.name))
            )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
