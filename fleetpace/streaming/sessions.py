"""Sessionize vehicle pings by inactivity gap.

Spark's session windows emit a session only after it closes. This job needs to report currently active
vehicles, so it maintains its own state across batches and writes open sessions alongside the closed ones.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import clock_time, period_number
from fleetpace.operators.pings import MAX_INGESTION_DELAY_S, filter_fresh_pings
from fleetpace.session import run_concurrently, materialize
from fleetpace.streaming.carryover import DoubleBufferedState
from fleetpace.streaming.job import StreamingJob

SESSION_GAP_S = 300
OPEN_PARTITION = "open"

_SPANS_SCHEMA = (
    "vehicle_number string, line string, first_s bigint, last_s bigint, pings bigint"
)
_SESSIONS_SCHEMA = "vehicle_number string, first_time timestamp_ntz, last_time timestamp_ntz, pings bigint, lines_served bigint"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each vehicle's spans that are at most ``SESSION_GAP_S`` apart into one row per session and line.

    Spans that end in the same five-minute bucket always share a session. They are pre-aggregated, so the
    window functions process at most one row per vehicle and bucket.
    """
    bounds_aggs = [F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s")]
    time_bucket = period_number("last_s", SESSION_GAP_S).alias("slot")
    spans_by_line = materialize(
        spans.groupBy("vehicle_number", time_bucket, "line").agg(
            *bounds_aggs, F.sum("pings").alias("pings")
        )
    )

    vehicle_window = Window.partitionBy("vehicle_number").orderBy("first_s", "slot")
    prev_max_end_s = F.max("last_s").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("vehicle_number", "session_no")
    session_bounds = (
        spans_by_line.groupBy("vehicle_number", "slot")
        .agg(*bounds_aggs)
        .withColumn("after_silence", F.col("first_s") - prev_max_end_s > SESSION_GAP_S)
        .withColumn("session_no", F.count_if("after_silence").over(vehicle_window))
        .withColumns(
            {
                "first_s": F.min("first_s").over(session_window),
                "last_s": F.max("last_s").over(session_window),
            }
        )
    )
    joined_df = spans_by_line.drop("first_s", "last_s").join(
        session_bounds, ["vehicle_number", "slot"]
    )
    return joined_df.groupBy("vehicle_number", "line", "first_s", "last_s").agg(
        F.sum("pings").alias("pings")
    )


class VehicleSessions(StreamingJob):
    """Writes sessions partitioned by the batch that closed them. Open sessions go to ``closed_by=open``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = self.table(
            "sessions", f"{_SESSIONS_SCHEMA}, closed_by string", "closed_by"
        )
        self.open_sessions = DoubleBufferedState(
            spark, f"{folder}/open_sessions", _SPANS_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        fresh_pings = filter_fresh_pings(stream_df.filter("vehicle_number IS NOT NULL"))
        return fresh_pings.selectExpr(
            "vehicle_number",
            "line",
            "clock_s AS first_s",
            "clock_s AS last_s",
            "1L AS pings",
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        merged_spans = materialize(
            merge_spans(self.open_sessions.received(batch_no).unionByName(batch_df))
        )

        # Watermark: a future fresh ping can be at most ten minutes older than the latest event time seen so far.
        max_event_time_s = merged_spans.agg(F.max("last_s")).first()[0] or 0
        is_open = (
            F.col("last_s") + SESSION_GAP_S >= max_event_time_s - MAX_INGESTION_DELAY_S
        )
        sessions = (
            merged_spans.groupBy("vehicle_number", "first_s", "last_s")
            .agg(F.sum("pings").alias("pings"), F.count("line").alias("lines_served"))
            .withColumns(
                {"first_time": clock_time("first_s"), "last_time": clock_time("last_s")}
            )
            .withColumn(
                "closed_by", F.when(is_open, OPEN_PARTITION).otherwise(str(batch_no))
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.sessions.replace(sessions, [OPEN_PARTITION]),
            lambda: self.open_sessions.hand_on(merged_spans.filter(is_open), batch_no),
        )

    def read(self) -> DataFrame:
        return self.sessions.read().drop("closed_by")
