"""Track resampling for replay and track simplification for archiving."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import MINUTE_S, clock_time, period_number
from fleetpace.operators.kernels import thin_partition
from fleetpace.operators.tracks import TRACK_KEY, track_window

TOLERANCE_M = 100.0


def resample(legs: DataFrame) -> DataFrame:
    """Interpolate each vehicle's position at every whole minute covered by its legs."""
    first_minute = period_number("prev_clock_s", MINUTE_S) + 1
    last_minute = period_number("clock_s", MINUTE_S)
    minute_s = F.col("minute_no") * MINUTE_S
    fraction = (minute_s - F.col("prev_clock_s")) / F.col("delta_time_s")
    return (
        legs.filter(first_minute <= last_minute)
        .withColumn("minute_no", F.explode(F.sequence(first_minute, last_minute)))
        .select(
            "vehicle_number",
            clock_time(minute_s).alias("minute_at"),
            "line",
            *(
                (
                    F.col(f"prev_{axis}") + F.expr(f"{axis} - prev_{axis}") * fraction
                ).alias(axis)
                for axis in ("lat", "lon")
            ),
            "speed_mps",
        )
    )


def simplify(fixes: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """Simplify each daily track so that time interpolation recovers the dropped fixes within ``tolerance_m``."""
    # The window shuffles a track's fixes into one partition. A daily track has at most one fix per second.
    sorted_fixes = (
        fixes.withColumn("ends_track", F.lead("clock_s").over(track_window()).isNull())
        .sortWithinPartitions(*TRACK_KEY, "clock_s")
        .select("vehicle_number", "clock_s", "lat", "lon", "ends_track")
    )
    simplified = sorted_fixes.mapInArrow(
        partial(thin_partition, tolerance_m=tolerance_m),
        sorted_fixes.drop("ends_track").schema,
    )
    return simplified.select(
        "vehicle_number", clock_time("clock_s").alias("ping_time"), "lat", "lon"
    )
