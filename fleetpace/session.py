"""Spark session setup, shared scratch storage and concurrent job execution."""

import re
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetpace.sources.folders import ManagedDirectory

SHARED_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A daily job generates several hundred classes; a larger cache avoids recompiling them for each run or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.Lock()
_OVERRIDDEN_VALUES: dict[tuple[SparkSession, str], list[str]] = defaultdict(list)


def build_session(
    app_name: str = "fleetpace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, the last to exit restores the original value."""
    with _SETTINGS_LOCK:
        _OVERRIDDEN_VALUES[spark, name].append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            spark.conf.set(name, _OVERRIDDEN_VALUES[spark, name].pop())
            if not _OVERRIDDEN_VALUES[spark, name]:
                del _OVERRIDDEN_VALUES[spark, name]


def _cap_size_setting(
    spark: SparkSession, setting: str, max_bytes: int
) -> AbstractContextManager[None]:
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    configured_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return temporary_setting(spark, setting, str(min(configured_bytes, max_bytes)))


def limit_read_partition_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the file scan partition size at ``max_bytes``, keeping the session's value if it is lower."""
    return _cap_size_setting(spark, "spark.sql.files.maxPartitionBytes", max_bytes)


def limit_rebalance_partition_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Like :func:`limit_read_partition_size`, but cap the AQE advisory partition size used for rebalanced writes."""
    return _cap_size_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", max_bytes
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fleetpace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/fleetpace/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result can be reused even after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read_parquet(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to enable column pruning and predicate pushdown on large results.

    A checkpoint also inherits its plan's size estimate. Successive joins multiply these estimates until they are
    so large that query planning stalls. Reading back from Parquet resets the estimate to the actual size.
    """
    return _write_and_read_parquet(make_scratch_path(rows.sparkSession, "table"), rows)


class ScratchTable:
    """A temporary Parquet table in the shared directory that keeps only its latest version, for iterative jobs."""

    def __init__(self):
        self._folder: ManagedDirectory | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new version, then delete the previous one, from which ``rows`` may be derived."""
        version_dir = ManagedDirectory(
            rows.sparkSession, make_scratch_path(rows.sparkSession, "working")
        )
        materialized_df = _write_and_read_parquet(f"{version_dir.path}/rows", rows)
        self.close()
        self._folder = version_dir
        return materialized_df

    def close(self) -> None:
        """Delete the table's files. DataFrames derived from them can no longer be evaluated."""
        if self._folder:
            self._folder.remove()
        self._folder = None


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
