"""Alerts for trackers that keep sending the same report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import parse_timestamp
from fleetpace.operators.distributions import top_n_per_group
from fleetpace.operators.skew import (
    repartition_by_row_count,
    get_max_group_rows,
    split_oversized,
)
from fleetpace.session import (
    materialize,
    limit_read_partition_size,
    limit_rebalance_partition_size,
)
from fleetpace.sources.partitioned import collect_partition_values
from fleetpace.streaming.history import day_of, with_clock_hour, with_day_hour
from fleetpace.streaming.job import StreamingJob

STUCK_REPEAT_THRESHOLD = 5

_REPORT_KEY = ["vehicle_number", "service_day", "ping_time"]
_REPORT_KEY_SCHEMA = "service_day string, vehicle_number string, ping_time string"

# The report key is nearly unique per row, so skew is detected on this coarser key.
_VEHICLE_HOUR_KEY = ["vehicle_number", "day_hour"]

# Compressed landings expand to many times their size in memory, where the writer sorts them by hour.
_WRITE_TASK_BYTES = 16 * 1024 * 1024


def _cap_skewed_reports(batch_df: DataFrame) -> DataFrame:
    """Limit each report in a skewed vehicle hour to its earliest landings, before one task receives all its rows."""
    regular_df, skewed_df = split_oversized(batch_df, _VEHICLE_HOUR_KEY)
    capped_df = top_n_per_group(
        skewed_df.distinct(), _REPORT_KEY, ["landed_at"], STUCK_REPEAT_THRESHOLD
    )
    return regular_df.unionByName(capped_df.drop("place"))


def _first_landings(landings: DataFrame) -> DataFrame:
    """Return each report's earliest distinct landings with their rank (``place``) and ``first_landed_at``.

    Deduplication and ranking share one sort. Duplicates are adjacent in that order, and ``stored`` rows take priority.
    """
    report_window = Window.partitionBy(*_REPORT_KEY).orderBy(
        "landed_at", F.desc("stored")
    )
    is_duplicate = (F.row_number().over(report_window) > 1) & F.lag("landed_at").over(
        report_window
    ).eqNullSafe(F.col("landed_at"))
    first_landed_at = F.first("landed_at").over(
        report_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    deduplicated_df = landings.withColumns(
        {"is_copy": is_duplicate, "first_landed_at": first_landed_at}
    ).filter("NOT is_copy")
    return top_n_per_group(
        deduplicated_df.drop("is_copy"),
        _REPORT_KEY,
        ["landed_at"],
        STUCK_REPEAT_THRESHOLD,
    )


class StuckTrackers(StreamingJob):
    """Emits one alert when the same ping time arrives from a vehicle for the fifth time. Later landings are not stored.

    Each batch rewrites the affected hour partitions, so file count scales with data size rather than batch count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        landing_schema = (
            f"{_REPORT_KEY_SCHEMA}, day_hour string, landed_at timestamp_ntz"
        )
        self.landings = self.table("landings", landing_schema, "day_hour")
        self.alerts = self.table(
            "alerts",
            f"{_REPORT_KEY_SCHEMA}, first_landed_at timestamp_ntz, alerted_at timestamp_ntz",
            "service_day",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reports_df = with_clock_hour(
            stream_df.dropna(subset=_REPORT_KEY), parse_timestamp("ping_time")
        )
        return with_day_hour(reports_df).select(*self.landings.columns)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with limit_read_partition_size(
            self.spark, _WRITE_TASK_BYTES
        ), limit_rebalance_partition_size(self.spark, _WRITE_TASK_BYTES):
            self._record(batch_df)

    def _record(self, batch_df: DataFrame) -> None:
        self.landings.finish_interrupted_update()
        group_counts_df = materialize(batch_df.groupBy(*_VEHICLE_HOUR_KEY).count())
        hours = collect_partition_values(group_counts_df, "day_hour")
        if not hours:
            return
        batch_row_count, largest_group_rows = group_counts_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        if largest_group_rows > get_max_group_rows(batch_df):
            batch_df = _cap_skewed_reports(batch_df)

        is_stuck = F.col("place") == STUCK_REPEAT_THRESHOLD
        is_new = ~F.col("stored")
        earliest_df = materialize(
            _first_landings(
                self._with_history(batch_df, batch_row_count, hours)
            ).filter(is_stuck | is_new)
        )
        stuck_df = earliest_df.filter(is_stuck).withColumnRenamed(
            "landed_at", "alerted_at"
        )
        self.alerts.append(
            stuck_df.join(self.alerts.read(map(day_of, hours)), _REPORT_KEY, "anti")
        )
        self.landings.update(
            hours, earliest_df.filter(is_new).select(*self.landings.columns).unionByName
        )

    def _with_history(
        self, batch_df: DataFrame, batch_row_count: int, hours: list[str]
    ) -> DataFrame:
        """Union the batch with the existing landings for ``hours``, flagged ``stored``, in size-bounded partitions."""
        stored_df = self.landings.read(hours)
        total_row_count = batch_row_count + stored_df.count()
        # If the batch fits in one task, broadcast it to filter the history to matching reports without a shuffle.
        if batch_row_count <= get_max_group_rows(batch_df):
            stored_df = stored_df.join(F.broadcast(batch_df), _REPORT_KEY, "semi")
        landings_df = stored_df.withColumn("stored", F.lit(True)).unionByName(
            batch_df.withColumn("stored", F.lit(False))
        )
        return repartition_by_row_count(landings_df, _REPORT_KEY, total_row_count)

    def read(self) -> DataFrame:
        return self.alerts.read()
