"""File-based table with Hive-style ``column=value`` partitioning that supports append, overwrite and upsert.

The files are plain Spark output that any reader can open. Concurrent writes to a table are not supported.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpace.operators.distributions import top_n_per_group
from fleetpace.sources.folders import Location, ManagedDirectory
from fleetpace.sources.formats import PARQUET, FileFormat

log = logging.getLogger(__name__)

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# Spark's readers skip names that begin with an underscore.
_STAGING_DIR = "_staging"

# Spark only splits a partition across writers above a size threshold. Salting spreads medium-sized ones too.
_WRITE_PARALLELISM = 8


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct values of a partition column. Cardinality is low (days, years or buckets)."""
    return sorted(str(row[0]) for row in df.select(column).distinct().collect())


@dataclass
class PartitionedTable:
    """A partitioned table. In this API, *partitions* are the values of the first ``partition_by`` column.

    With ``rebalance``, rows are shuffled into evenly sized files: a small partition gets few files, and
    a large one is written by many tasks. Without it, rows are written without a shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]
    file_format: FileFormat = PARQUET
    sort_by: Sequence[str] = ()
    rebalance: bool = True

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def partition_path(self, value: str) -> str:
        escaped = _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value
        )
        return f"{self.path}/{self.partition_by[0]}={escaped}"

    def partitions(self, candidates: Iterable[str] | None = None) -> list[str]:
        """List the existing partitions, optionally restricted to ``candidates``."""
        name_parts = (
            name.partition("=") for name in Location(self.spark, self.path).names()
        )
        existing = {
            unquote(value)
            for column, _, value in name_parts
            if column == self.partition_by[0]
        }
        return sorted(
            existing if candidates is None else existing.intersection(candidates)
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing other files. Missing partitions are skipped."""
        paths = [self.partition_path(value) for value in self.partitions(partitions)]
        reader = self.file_format.reader(self.spark).schema(self.schema)
        if not paths:
            return reader.load([]).limit(0)
        return reader.option("basePath", self.path).load(paths).select(*self.columns)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").save(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the leaf partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def replace(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Replace the full contents of ``partitions`` with ``df``, which must not be read from this table."""
        self.finish_interrupted_update()
        with self.emptied_unless_written(partitions):
            self.overwrite(df)

    @contextmanager
    def emptied_unless_written(self, partitions: Iterable[str]) -> Iterator[None]:
        """Truncate any of ``partitions`` that the wrapped overwrite writes no rows to, so no stale data remains."""
        paths = [self.partition_path(value) for value in self.partitions(partitions)]
        old_files = {path: Location(self.spark, path).any_data_file() for path in paths}
        yield
        for path, old_file in old_files.items():
            if old_file and old_file.exists():
                self.file_format.writer(self.read([]).drop(*self.partition_by)).mode(
                    "overwrite"
                ).save(path)

    def update(
        self,
        partitions: Iterable[str] | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` (all if None) by applying ``transform`` to their current rows.

        Spark's directory swap is not atomic and keeps no copy of the old rows. The new data is therefore staged
        first, so if a run is interrupted during the swap, the next write completes it from staging.
        """
        self.finish_interrupted_update()
        existing_partitions = self.partitions(partitions)
        updated_df = transform(self.read(existing_partitions))
        if not existing_partitions:
            self.overwrite(updated_df)
            return
        staging_dir = ManagedDirectory(
            self.spark, f"{self.path}/{_STAGING_DIR}/{uuid.uuid4().hex}"
        )
        updated_df.select(*self.columns).write.parquet(f"{staging_dir.path}/rows")
        (staging_dir / "partitions").write_text("\n".join(existing_partitions))
        (staging_dir / "status").write_text("ready")
        self._apply(staging_dir)
        staging_dir.remove()

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Update rows that match on ``keys``, insert new rows and leave the rest unchanged.

        Keys must be unique in ``df``, and a key must always map to the same partition. Passing the
        ``partitions`` of ``df`` avoids an extra scan. No other partition is read or written.
        """
        self.finish_interrupted_update()
        if not self.partitions(partitions):
            self.overwrite(df)
            return
        if partitions is None:
            partitions = collect_partition_values(df, self.partition_by[0])
        incoming_df = df.select(*self.columns).withColumn("_age", F.lit(0))

        def merge_incoming(existing_df: DataFrame) -> DataFrame:
            return top_n_per_group(
                incoming_df.unionByName(existing_df.withColumn("_age", F.lit(1))),
                keys,
                ["_age"],
                1,
            )

        self.update(partitions, merge_incoming)

    def finish_interrupted_update(self) -> None:
        """Apply any update that an interrupted run fully staged but did not finish committing."""
        staging_root = Location(self.spark, f"{self.path}/{_STAGING_DIR}")
        for staging_dir in (staging_root / name for name in staging_root.names()):
            if (staging_dir / "status").read_text() == "ready":
                log.warning("finishing the interrupted update in %s", staging_dir.path)
                self._apply(staging_dir)

    def _apply(self, staging_dir: Location) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{staging_dir.path}/rows"
        )
        with self.emptied_unless_written(
            (staging_dir / "partitions").read_text().splitlines()
        ):
            self.overwrite(staged_df)
        (staging_dir / "status").write_text("applied")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.columns)
        if self.rebalance:
            salted_df = df.withColumn(
                "_lane", F.spark_partition_id() % _WRITE_PARALLELISM
            )
            df = salted_df.hint("rebalance", *self.partition_by, "_lane").drop("_lane")
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return self.file_format.writer(df).partitionBy(*self.partition_by)
