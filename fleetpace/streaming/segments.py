"""Append-only streaming computation of vehicle segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace import schemas
from fleetpace.functions.clock import seconds
from fleetpace.operators.pings import parse_ping_times
from fleetpace.operators.segments import VEHICLE_DAY, with_movement
from fleetpace.operators.skew import with_preceding_max
from fleetpace.sources.partitioned import collect_partition_values
from fleetpace.streaming.history import day_of, with_day_part
from fleetpace.streaming.job import StreamingJob

_VEHICLE_DAY_SCHEMA = "service_day string, vehicle_number string"
_POSITION_TYPE = "struct<ping_time: timestamp_ntz, lat: double, lon: double>"


def build_in_order_segments(pings: DataFrame, last_positions: DataFrame) -> DataFrame:
    """Build a segment for each ping with a later event time than all prior arrivals, including ``last_positions``."""
    valid_pings = parse_ping_times(
        pings.dropna(subset=["vehicle_number", "lat", "lon"])
    ).filter("ping_time <= landed_at")
    # Stored positions have a null landed_at, so they sort first.
    arrivals = valid_pings.drop("clock_s").unionByName(
        last_positions, allowMissingColumns=True
    )
    arrival_order = [
        "landed_at",
        "ping_time",
        "lat",
        "lon",
        F.asc_nulls_last("line"),
        F.asc_nulls_last("brigade"),
    ]
    # The running max of sort_key selects the first arrival with the latest event time, i.e. the last accepted ping.
    negated_delay = F.coalesce(F.col("ping_time") - F.col("landed_at"), seconds(1))
    sort_key = F.struct(
        "ping_time",
        negated_delay,
        (-F.col("lat")).alias("lat"),
        (-F.col("lon")).alias("lon"),
    )
    prev_cols = {
        "prev_time": F.col("best.ping_time"),
        "prev_lat": -F.col("best.lat"),
        "prev_lon": -F.col("best.lon"),
    }
    return with_movement(
        with_preceding_max(arrivals, VEHICLE_DAY, arrival_order, "best", sort_key)
        .filter(
            "landed_at IS NOT NULL AND (best IS NULL OR ping_time > best.ping_time)"
        )
        .withColumns(prev_cols)
        .drop("best", "landed_at")
    )


class LiveSegments(StreamingJob):
    """Emits each vehicle's distance and speed as its pings arrive. Duplicate and out-of-order pings are dropped."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        segments_schema = f"{schemas.SEGMENTS_SCHEMA}, batch_no bigint"
        self.segments = self.table(
            "segments", segments_schema, "service_day", "batch_no", rebalance=False
        )
        # Also store the pre-batch position, so that a retried batch starts from the same state as its first attempt.
        positions_schema = f"{_VEHICLE_DAY_SCHEMA}, batch_no bigint, before_batch {_POSITION_TYPE}, latest {_POSITION_TYPE}, day_part string"
        self.positions = self.table("positions", positions_schema, "day_part")

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        partitions = collect_partition_values(with_day_part(batch_df), "day_part")
        self.positions.finish_interrupted_update()
        last_positions = (
            self.positions.read(partitions)
            .withColumn(
                "position", F.expr(f"IF(batch_no = {batch_no}, before_batch, latest)")
            )
            .filter("position IS NOT NULL")
            .select(*VEHICLE_DAY, "position.*")
        )
        self.segments.overwrite(
            build_in_order_segments(batch_df, last_positions).withColumn(
                "batch_no", F.lit(batch_no)
            )
        )

        batch_segments = self.segments.read(map(day_of, partitions)).filter(
            F.col("batch_no") == batch_no
        )
        start_position = F.expr(
            "IF(prev_time IS NULL, NULL, struct(prev_time AS ping_time, prev_lat AS lat, prev_lon AS lon))"
        )
        position_updates = batch_segments.groupBy(*VEHICLE_DAY, "batch_no").agg(
            F.min_by(start_position, "ping_time").alias("before_batch"),
            F.max(F.struct("ping_time", "lat", "lon")).alias("latest"),
        )
        self.positions.upsert(with_day_part(position_updates), VEHICLE_DAY, partitions)

    def read(self) -> DataFrame:
        position_cols = (
            "service_day",
            "vehicle_number",
            "ping_time",
            "line",
            "lat",
            "lon",
        )
        return self.segments.read().select(
            *position_cols, "delta_time_s", "delta_dist_m", "speed_instant_mps"
        )
