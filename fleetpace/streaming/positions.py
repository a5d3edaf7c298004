"""The last known position of every vehicle, for a live map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.geo import in_service_area
from fleetpace.functions.text import nulls_last
from fleetpace.operators.pings import parse_ping_times
from fleetpace.session import materialize
from fleetpace.streaming.job import StreamingJob

_POSITIONS_SCHEMA = (
    "vehicle_number string, ping_time timestamp_ntz, line string, brigade string, lat double, lon double, "
    "pings bigint, snapshot string"
)


class LatestPositions(StreamingJob):
    """Keeps one row per vehicle in the state store and the table. An older report never replaces a newer one."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Every batch updates vehicles across the whole fleet, so finer partitioning would not reduce rewrites.
        self.positions = self.table(
            "positions", _POSITIONS_SCHEMA, "snapshot", sort_by=["vehicle_number"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        in_area_df = stream_df.filter(F.isnotnull("vehicle_number") & in_service_area())
        valid_df = (
            parse_ping_times(in_area_df)
            .filter("ping_time <= landed_at")
            .withColumn("age", -F.col("clock_s"))
        )
        latest_ping = F.min(
            F.struct("age", "lat", "lon", *nulls_last("line", "brigade"), "ping_time")
        )
        vehicles_df = valid_df.groupBy("vehicle_number").agg(
            latest_ping.alias("newest"), F.count("*").alias("pings")
        )
        return vehicles_df.select(
            "vehicle_number", "newest.*", "pings", F.lit("current").alias("snapshot")
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.positions.upsert(materialize(batch_df), ["vehicle_number"], ["current"])

    def read(self) -> DataFrame:
        return self.positions.read().drop("snapshot")
