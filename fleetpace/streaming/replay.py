"""Replay archived records through a streaming job in arrival order, for backfills or dry runs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import clock_seconds
from fleetpace.session import make_scratch_path
from fleetpace.sources.folders import ManagedDirectory
from fleetpace.streaming.job import StreamingJob

ROWS_PER_BATCH = 50_000_000


def _count_boundaries_below(
    value: Column, boundaries: list[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted boundaries less than ``value``."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    upper_half = _count_boundaries_below(value, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(value > boundaries[mid], upper_half).otherwise(
        _count_boundaries_below(value, boundaries[:mid], offset)
    )


class ReplaySource:
    """A file stream source that delivers a DataFrame in roughly equal batches, ordered by ``arrival_col``.

    Uses at least ``min_deliveries`` batches, and more for large inputs to limit the batch size. The data is
    written once regardless of the batch count; delivering a batch only moves its partition directory.
    """

    def __init__(self, df: DataFrame, arrival_col: str, min_deliveries: int = 2):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = ManagedDirectory(
            self._spark, make_scratch_path(self._spark, "replay")
        )
        self.inbox = ManagedDirectory(self._spark, f"{self._folder.path}/inbox").path
        self.deliveries = max(min_deliveries, math.ceil(df.count() / ROWS_PER_BATCH))

        arrivals_df = df.withColumn("_arrival_s", clock_seconds(arrival_col))
        quantiles = [
            (delivery_no + 1) / self.deliveries
            for delivery_no in range(self.deliveries)
        ]
        boundaries = (
            arrivals_df.agg(
                F.percentile_approx("_arrival_s", quantiles, 100 * self.deliveries)
            ).first()[0]
            or []
        )
        batched_df = arrivals_df.withColumn(
            "delivery", _count_boundaries_below(F.col("_arrival_s"), boundaries[:-1])
        )
        batched_df.drop("_arrival_s").write.partitionBy("delivery").parquet(
            f"{self._folder.path}/waiting"
        )

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def deliver(self, delivery_no: int) -> None:
        """Move one batch into the stream's input directory. Rows with the same arrival time share a batch."""
        if (self._folder / f"waiting/delivery={delivery_no}").exists():
            self._folder.publish(
                f"waiting/delivery={delivery_no}", f"{self.inbox}/{delivery_no}"
            )

    def close(self) -> None:
        """Delete the staged copy of the data."""
        self._folder.remove()


def replay(job: StreamingJob, *sources: ReplaySource) -> DataFrame:
    """Replay ``sources`` through ``job``, which stops and resumes from its checkpoint after each batch."""
    for delivery_no in range(max(source.deliveries for source in sources)):
        for source in sources:
            source.deliver(delivery_no)
        job.run(*(source.stream() for source in sources))
    for source in sources:
        source.close()
    return job.read()
