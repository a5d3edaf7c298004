"""Incremental daily vehicle statistics, recomputed when late or out-of-order pings arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace import schemas
from fleetpace.functions.clock import parse_timestamp
from fleetpace.operators.segments import (
    PING_ORDER,
    PREVIOUS_POSITION,
    VEHICLE_DAY,
    with_movement,
)
from fleetpace.operators.skew import join_lookup, with_lag
from fleetpace.operators.statistics import VEHICLE_KEY, travel_totals
from fleetpace.session import run_concurrently, materialize
from fleetpace.sources.partitioned import collect_partition_values
from fleetpace.streaming.history import (
    day_of,
    with_clock_hour,
    with_day_hour,
    with_day_part,
)
from fleetpace.streaming.job import StreamingJob

_VEHICLE_HOUR_KEY = (*VEHICLE_DAY, "clock_hour")
_KEY_SCHEMA = f"service_day string, {schemas.LABEL_FIELDS}"
_PING_TYPE = "struct<ping_time: timestamp_ntz, lat: double, lon: double, line: string, brigade: string>"


def hour_summaries(pings: DataFrame) -> DataFrame:
    """Aggregate within-hour movement and the first and last ping for each vehicle key and clock hour."""
    intra_hour_segments = with_movement(
        with_lag(pings, _VEHICLE_HOUR_KEY, PING_ORDER, PREVIOUS_POSITION)
    )
    return intra_hour_segments.groupBy(*VEHICLE_KEY, "clock_hour").agg(
        F.count("*").alias("segments"),
        F.sum("delta_dist_m").alias("delta_dist_m"),
        F.sum("delta_time_s").alias("delta_time_s"),
        F.min(F.struct(*PING_ORDER)).alias("first_ping"),
        F.max(F.struct(*PING_ORDER)).alias("last_ping"),
    )


def aggregate_daily_stats(summaries: DataFrame) -> DataFrame:
    """Roll hourly summaries up to daily statistics, adding the movement from each hour's last ping to the next ping."""
    hour_bounds = summaries.groupBy(*_VEHICLE_HOUR_KEY).agg(
        F.min("first_ping").alias("first"), F.max("last_ping").alias("last")
    )
    prev_ping = F.lag("last").over(
        Window.partitionBy(*VEHICLE_DAY).orderBy("clock_hour")
    )
    prev_cols = (
        prev_ping[source_col].alias(name)
        for name, source_col in PREVIOUS_POSITION.items()
    )
    cross_hour_segments = with_movement(
        hour_bounds.select(
            *VEHICLE_DAY, "first.*", *prev_cols, F.lit(0).alias("segments")
        )
    )
    movement = summaries.unionByName(cross_hour_segments, allowMissingColumns=True)
    return movement.groupBy(*VEHICLE_KEY).agg(
        F.sum("segments").alias("segments"), *travel_totals()
    )


class LiveVehicleStats(StreamingJob):
    """Incrementally maintains a table that matches the batch statistics over all pings received so far.

    Each micro-batch recomputes only the affected vehicle-hours, then the daily totals of those vehicles.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        hour_fields = f"{_KEY_SCHEMA}, clock_hour int, day_hour string"
        pings_schema = f"{hour_fields}, ping_time timestamp_ntz, lat double, lon double, batch_no bigint"
        movement_fields = "segments bigint, delta_dist_m double, delta_time_s bigint"
        self.pings = self.table(
            "pings", pings_schema, "day_hour", "batch_no", rebalance=False
        )
        self.hours = self.table(
            "hours",
            f"{hour_fields}, {movement_fields}, first_ping {_PING_TYPE}, last_ping {_PING_TYPE}",
            "day_hour",
        )
        self.stats = self.table(
            "stats",
            f"{_KEY_SCHEMA}, segments bigint, {schemas.TOTALS_FIELDS}, day_part string",
            "day_part",
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        parsed_pings = batch_df.withColumns(
            {"ping_time": parse_timestamp("ping_time"), "batch_no": F.lit(batch_no)}
        )
        new_pings = with_day_hour(with_clock_hour(parsed_pings, "ping_time"))
        affected_keys, _ = run_concurrently(
            self.spark,
            lambda: materialize(new_pings.select(*_VEHICLE_HOUR_KEY).distinct()),
            lambda: self.pings.overwrite(new_pings),
        )
        self._recompute_hours(affected_keys)
        self._recompute_days(affected_keys.select(*VEHICLE_DAY).distinct())

    def _recompute_hours(self, affected_keys: DataFrame) -> None:
        partitions = collect_partition_values(with_day_hour(affected_keys), "day_hour")
        recomputed_df = with_day_hour(
            hour_summaries(
                join_lookup(
                    self.pings.read(partitions),
                    affected_keys,
                    _VEHICLE_HOUR_KEY,
                    "semi",
                )
            )
        )
        self.hours.update(
            partitions,
            lambda existing_df: join_lookup(
                existing_df, affected_keys, _VEHICLE_HOUR_KEY, "anti"
            ).unionByName(recomputed_df),
        )

    def _recompute_days(self, vehicles: DataFrame) -> None:
        partitions = collect_partition_values(with_day_part(vehicles), "day_part")
        days = set(map(day_of, partitions))
        summaries = self.hours.read(
            day_hour for day_hour in self.hours.partitions() if day_of(day_hour) in days
        )
        stats = aggregate_daily_stats(
            join_lookup(summaries, vehicles, VEHICLE_DAY, "semi")
        )
        self.stats.upsert(with_day_part(stats), VEHICLE_KEY, partitions)

    def read(self) -> DataFrame:
        return self.stats.read().drop("day_part")
