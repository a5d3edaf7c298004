"""Streaming ingestion of the position feed, standalone or as the first stage of the daily jobs."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace import schemas
from fleetpace.functions.clock import parse_timestamp
from fleetpace.operators.feed import parse_feed_entries
from fleetpace.operators.skew import null_safe_join
from fleetpace.plans.landing import ingest_responses
from fleetpace.plans.refresh import refresh
from fleetpace.plans.store_transfer import export_days, read_daily_exports
from fleetpace.session import ScratchTable, run_concurrently
from fleetpace.sources.warehouse import FEED_REJECTS_SCHEMA, Warehouse
from fleetpace.streaming.history import TouchedHours, with_clock_hour
from fleetpace.streaming.job import StreamingJob

_REPORT_KEY = ("service_day", *schemas.REPORT_COLUMNS)


class FeedLanding(StreamingJob):
    """Appends reports, deduplicated per service day regardless of how often or how late they arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reports = self.table(
            "reports",
            f"{schemas.PINGS_SCHEMA}, clock_hour int",
            "service_day",
            sort_by=["clock_hour"],
        )
        self.quarantine = self.table(
            "quarantine",
            f"{FEED_REJECTS_SCHEMA}, batch_no bigint",
            "service_day",
            "batch_no",
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with closing(ScratchTable()) as table:
            self._land(
                with_clock_hour(
                    parse_feed_entries(batch_df, table), parse_timestamp("ping_time")
                ),
                batch_no,
            )

    def _land(self, entries_df: DataFrame, batch_no: int) -> None:
        valid_df = entries_df.filter("reason IS NULL")
        deduped_df = valid_df.groupBy(*_REPORT_KEY, "clock_hour").agg(
            F.min("landed_at").alias("landed_at")
        )
        existing_df = TouchedHours.of(valid_df).read(self.reports).select(*_REPORT_KEY)
        rejected_df = entries_df.filter("reason IS NOT NULL").withColumn(
            "batch_no", F.lit(batch_no)
        )
        run_concurrently(
            self.spark,
            lambda: self.reports.append(
                null_safe_join(deduped_df, existing_df, _REPORT_KEY, "anti")
            ),
            lambda: self.quarantine.overwrite(rejected_df),
        )

    def read(self) -> DataFrame:
        return self.reports.read().select(*_REPORT_KEY)


class FeedToExport(StreamingJob):
    """Ingests the feed into the warehouse at ``folder``, then rebuilds and exports each day affected by a batch.

    Every step is idempotent. Since whole days are rebuilt, this suits batch intervals of about an hour;
    use :class:`~fleetpace.streaming.statistics.LiveVehicleStats` for shorter ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.warehouse = Warehouse.at(spark, folder)
        self.exports = f"{folder}/exports"

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        if days := ingest_responses(self.warehouse, batch_df):
            refresh(self.warehouse, days)
            export_days(self.warehouse.store, days, self.exports)

    def read(self) -> DataFrame:
        return read_daily_exports(self.spark, self.exports)
