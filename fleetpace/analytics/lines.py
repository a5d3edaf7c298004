"""Service metrics per line, computed from cleaned tracks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import clock_time, period_number
from fleetpace.functions.geo import grid_cell
from fleetpace.functions.measures import (
    KMPH_PER_MPS,
    overall_kmph,
    total_hours,
    total_km,
)
from fleetpace.operators.distributions import exact_quantiles
from fleetpace.session import materialize

QUARTER_HOUR_S = 900
HEADWAY_CELLS_PER_DEGREE = 100
MAX_HEADWAY_S = 3600


def plausible_line_stats(legs: DataFrame) -> DataFrame:
    """Compute line totals per calendar date, excluding duplicates, GPS jumps and gaps but including stationary time."""
    totals = legs.groupBy("track_date", "line").agg(
        F.count("*").alias("legs"),
        F.count_distinct("vehicle_number").alias("vehicles"),
        total_km().alias("dist_km"),
        total_hours().alias("time_h"),
        overall_kmph().alias("speed_kmph"),
    )
    return totals.withColumnRenamed("track_date", "leg_date")


def hourly_speed(legs: DataFrame) -> DataFrame:
    """Compute each line's overall, median and 85th-percentile speed by hour of day, across all dates."""
    hourly_legs = materialize(
        legs.select(
            "line",
            F.hour("ping_time").alias("hour_of_day"),
            "delta_dist_m",
            "delta_time_s",
        )
    )
    summary = exact_quantiles(
        hourly_legs.withColumn(
            "kmph", F.try_divide("delta_dist_m", "delta_time_s") * KMPH_PER_MPS
        ),
        ["line", "hour_of_day"],
        "kmph",
        {"median_kmph": 0.5, "p85_kmph": 0.85},
        also=[overall_kmph().alias("speed_kmph")],
    )
    return summary.withColumnRenamed("n", "legs")


def peak_fleet(fixes: DataFrame) -> DataFrame:
    """Count vehicles per date and line, both in total and in the busiest 15-minute slot."""
    # The collected set is bounded by the 96 slots in a day.
    vehicle_slots = fixes.groupBy("track_date", "line", "vehicle_number").agg(
        F.sort_array(F.collect_set(period_number("clock_s", QUARTER_HOUR_S))).alias(
            "slots"
        )
    )
    slot_counts = (
        vehicle_slots.select(
            "track_date", "line", F.posexplode("slots").alias("nth", "slot")
        )
        .groupBy("track_date", "line", "slot")
        .agg(
            F.count("*").alias("running"),
            F.count_if(F.col("nth") == 0).alias("counted_here"),
        )
    )
    earliest_peak = F.min_by("slot", F.struct(-F.col("running"), "slot"))
    return slot_counts.groupBy(F.col("track_date").alias("fix_date"), "line").agg(
        F.sum("counted_here").alias("vehicles"),
        F.count("*").alias("active_slots"),
        F.max("running").alias("peak_vehicles"),
        clock_time(earliest_peak * QUARTER_HOUR_S).alias("peak_start"),
    )


def headways(legs: DataFrame) -> DataFrame:
    """Estimate the mean headway and expected passenger wait per line and date, without a timetable.

    Buses that make the same transition between grid cells pass the same place in the same direction. A passenger
    arriving at random is more likely to hit a long headway, so the expected wait weights each headway by its length.
    """
    cell_columns = grid_cell(HEADWAY_CELLS_PER_DEGREE, "prev_") | grid_cell(
        HEADWAY_CELLS_PER_DEGREE
    )
    crossing_keys = ["line", "track_date", *cell_columns]
    # Crossings in the same second add no headway. Deduplicating caps a window partition at one row per second of a day.
    crossings = (
        legs.withColumns(cell_columns)
        .filter("line IS NOT NULL AND (cell_y != prev_cell_y OR cell_x != prev_cell_x)")
        .select(*crossing_keys, "clock_s")
        .distinct()
    )
    gap = F.col("clock_s") - F.lag("clock_s").over(
        Window.partitionBy(*crossing_keys).orderBy("clock_s")
    )
    return (
        crossings.withColumn("gap_s", gap)
        .filter(F.col("gap_s") <= MAX_HEADWAY_S)
        .groupBy("line", F.col("track_date").alias("leg_date"))
        .agg(
            F.count("*").alias("headways"),
            F.avg("gap_s").alias("mean_headway_s"),
            F.expr("sum(gap_s * gap_s) / (2 * sum(gap_s))").alias("expected_wait_s"),
        )
    )
