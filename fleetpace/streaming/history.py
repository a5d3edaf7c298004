"""Helpers for looking up the historical pings that a batch can affect.

Files can arrive days late, so jobs that must never drop a ping cannot expire state with a watermark. They keep
their history in tables instead, partitioned or sorted by service day and ``clock_hour``. A batch then reads
only the hours that it has pings for, and rewrites only the partitions that it changes.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions import ColumnOrName
from fleetpace.functions.clock import parse_day, hour_number
from fleetpace.sources.partitioned import PartitionedTable

_VEHICLE_BUCKETS = 8


def with_clock_hour(pings_df: DataFrame, timestamp: ColumnOrName) -> DataFrame:
    """Add ``clock_hour`` for ``timestamp``: 1 to 24 within the service day, 0 before it, 25 after it, -1 for null."""
    hour_offset = hour_number(timestamp) - F.unix_date(parse_day("service_day")) * 24
    hour_bucket = F.width_bucket(hour_offset, F.lit(0), F.lit(24), F.lit(24)).cast(
        "int"
    )
    return pings_df.withColumn("clock_hour", F.coalesce(hour_bucket, F.lit(-1)))


def with_day_hour(df: DataFrame) -> DataFrame:
    """Add the ``day_hour`` partition column from ``service_day`` and ``clock_hour``."""
    return df.withColumn("day_hour", F.concat_ws("_", "service_day", "clock_hour"))


def with_day_part(df: DataFrame) -> DataFrame:
    """Add the ``day_part`` partition column from ``service_day`` and a hash bucket of ``vehicle_number``."""
    bucket = F.pmod(F.hash("vehicle_number"), F.lit(_VEHICLE_BUCKETS))
    return df.withColumn("day_part", F.concat_ws("_", "service_day", bucket))


def day_of(partition: str) -> str:
    """Extract the service day from a ``day_hour`` or ``day_part`` partition value."""
    return partition.partition("_")[0]


@dataclass(frozen=True)
class TouchedHours:
    """The distinct ``clock_hour`` values in a batch, at most 27 per service day."""

    by_day: dict[str, list[int]]

    @classmethod
    def of(cls, pings_df: DataFrame) -> "TouchedHours":
        return cls(
            dict(
                pings_df.groupBy("service_day")
                .agg(F.collect_set("clock_hour"))
                .collect()
            )
        )

    @property
    def days(self) -> list[str]:
        return sorted(self.by_day)

    @property
    def contains_row(self) -> Column:
        """Predicate matching these hours. Days with the same hours share a clause to keep it small in backfills."""
        days_by_hours = defaultdict(list)
        for day, hours in self.by_day.items():
            days_by_hours[",".join(map(str, sorted(hours)))].append(day)
        predicates = (
            F.col("service_day").isin(days) & F.expr(f"clock_hour IN ({hours})")
            for hours, days in days_by_hours.items()
        )
        return reduce(or_, predicates, F.lit(False))

    def read(self, history_table: PartitionedTable) -> DataFrame:
        return history_table.read(self.days).filter(self.contains_row)
