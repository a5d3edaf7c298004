"""Per-vehicle analytics: duties, standstills and mileage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import clock_time
from fleetpace.functions.measures import total_km
from fleetpace.operators.tracks import (
    MAX_LEG_S,
    MAX_SPEED_MPS,
    STANDING_MPS,
    TRACK_KEY,
    track_window,
    summarize_runs,
    build_track_steps,
)

DUTY_BREAK_S = 1800
MIN_STANDSTILL_S = 180


def is_duty_start() -> Column:
    """Flag steps where the vehicle starts reporting, resumes after a duty break, or changes line or brigade."""
    return F.expr(
        f"(delta_time_s <= {DUTY_BREAK_S} AND line <=> prev_line AND brigade <=> prev_brigade) IS NOT TRUE"
    )


def duty_steps(pings: DataFrame, before_s: int = DUTY_BREAK_S) -> DataFrame:
    """Build steps with ``begins_duty`` and ``ends_duty`` flags, looking back and ahead across date boundaries."""
    steps = build_track_steps(pings, before_s, DUTY_BREAK_S).withColumn(
        "begins_duty", is_duty_start()
    )
    return steps.withColumn(
        "ends_duty", F.lead("begins_duty", default=True).over(track_window())
    )


def driven_m() -> Column:
    """Return a step's distance in metres, or 0 for a GPS jump with an implausible speed."""
    return F.when(F.col("speed_mps") <= MAX_SPEED_MPS, F.col("delta_dist_m")).otherwise(
        0.0
    )


def detect_duties(pings: DataFrame) -> DataFrame:
    """Sessionize each vehicle's fixes into duties on one line and brigade. Every fix belongs to exactly one duty."""
    steps = (
        build_track_steps(pings, before_s=DUTY_BREAK_S)
        .filter("on_date")
        .withColumn("opens", is_duty_start())
    )
    sums = {
        "fixes": F.lit(1),
        "dist_km": F.when(F.col("opens"), 0.0).otherwise(driven_m() / 1000),
    }
    return summarize_runs(steps, DUTY_BREAK_S, sums, ["line", "brigade"]).select(
        "vehicle_number",
        clock_time("first_s").alias("start_time"),
        clock_time("last_s").alias("end_time"),
        "line",
        "brigade",
        *sums,
    )


def detect_standstills(
    pings: DataFrame, min_duration_s: int = MIN_STANDSTILL_S
) -> DataFrame:
    """Detect runs of consecutive stationary legs and return each run's time range, last line and last position."""
    # Look back two fixes, since the previous leg determines whether a date's first leg continues a run.
    stationary_legs = (
        build_track_steps(pings, before_s=2 * MAX_LEG_S)
        .withColumn("stands", F.col("is_leg") & (F.col("speed_mps") < STANDING_MPS))
        .withColumn("opens", ~F.lag("stands", default=False).over(track_window()))
        .filter("on_date AND stands")
    )
    sums = {"duration_s": F.col("delta_time_s"), "legs": F.lit(1)}
    standstills = summarize_runs(
        stationary_legs, MAX_LEG_S, sums, ["line", "lat", "lon"]
    )
    return standstills.filter(F.col("duration_s") >= min_duration_s).select(
        "vehicle_number",
        clock_time(F.col("last_s") - F.col("duration_s")).alias("start_time"),
        clock_time("last_s").alias("end_time"),
        *sums,
        "line",
        "lat",
        "lon",
    )


def odometer(legs: DataFrame) -> DataFrame:
    """Compute each vehicle's daily and cumulative mileage and the number of idle days before each date."""
    daily = legs.groupBy(*TRACK_KEY).agg(
        total_km().alias("dist_km"), F.count_distinct("line").alias("lines_served")
    )
    # The window sees one row per vehicle and date, regardless of the number of legs.
    vehicle_window = Window.partitionBy("vehicle_number").orderBy("track_date")
    return daily.select(
        "vehicle_number",
        F.col("track_date").alias("leg_date"),
        "dist_km",
        F.sum("dist_km").over(vehicle_window).alias("odometer_km"),
        "lines_served",
        (F.datediff("track_date", F.lag("track_date").over(vehicle_window)) - 1).alias(
            "idle_days"
        ),
    )
