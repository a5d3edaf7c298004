"""Base class for streaming jobs."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpace.session import temporary_setting
from fleetpace.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

_PROGRESS_POLL_INTERVAL_S = 10


class StreamingJob(ABC):
    """A streaming query whose checkpoint and tables are stored in one shared directory.

    On restart, Spark replays the unfinished batch with the same batch ID. :meth:`write_batch` must
    therefore be idempotent, even if an earlier attempt was only partially written.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self, name: str, schema: str, *partition_by: str, **options
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, **options
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write_batch`."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        # No job emits rows on a watermark advance alone, so state eviction can wait for the next batch with data.
        with temporary_setting(
            self.spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
        ):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def run(self, *streams: DataFrame, every: str | None = None) -> int:
        """Run the job until it terminates. Warn about late updates dropped by the watermark and return their count."""
        query = self.start(*streams, every=every)
        total_dropped = 0
        last_batch = -1
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_POLL_INTERVAL_S)
            for progress in query.recentProgress:
                dropped = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                if dropped and progress.batchId > last_batch:
                    total_dropped = total_dropped + dropped
                    last_batch = progress.batchId
                    log.warning(
                        "batch %d came out of order: %d window update(s) are not counted",
                        last_batch,
                        dropped,
                    )
        return total_dropped
