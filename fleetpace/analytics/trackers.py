"""GPS tracker fault detection: position spikes, reporting gaps and repair priority."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import (
    HOUR_S,
    clock_time,
    parse_day,
    parse_timestamp,
    seconds,
)
from fleetpace.functions.geo import AREA_DIAMETER_M, equirectangular_m, in_service_area
from fleetpace.operators.skew import with_row_index
from fleetpace.operators.tracks import (
    MAX_LEG_S,
    MAX_SPEED_MPS,
    track_window,
    build_track_steps,
)
from fleetpace.session import materialize

# Over a longer interval, even crossing the whole service area is too slow to count as a GPS jump.
_MAX_JUMP_S = math.ceil(AREA_DIAMETER_M / MAX_SPEED_MPS)

FAULTS = ("jumps", "clock_errors", "repeats", "lost_positions")
_IQR_PER_STANDARD_DEVIATION = 1.349


def gps_spikes(pings: DataFrame) -> DataFrame:
    """Detect single-fix position outliers in each track and compute the extra distance each one adds."""
    next_fix_cols = {
        f"next_{name}": F.lead(name).over(track_window())
        for name in ("clock_s", "lat", "lon")
    }
    dist_out_m = equirectangular_m("next_lat", "lat", "next_lon", "lon")
    direct_m = equirectangular_m("next_lat", "prev_lat", "next_lon", "prev_lon")
    speed_out = F.try_divide(dist_out_m, F.expr("next_clock_s - clock_s"))
    direct_speed = F.try_divide(direct_m, F.expr("next_clock_s - prev_clock_s"))
    return (
        build_track_steps(pings, _MAX_JUMP_S, _MAX_JUMP_S)
        .withColumns(next_fix_cols)
        .filter(F.col("on_date") & (F.col("speed_mps") > MAX_SPEED_MPS))
        .filter((speed_out > MAX_SPEED_MPS) & (direct_speed <= MAX_SPEED_MPS))
        .select(
            "vehicle_number",
            "ping_time",
            "line",
            "lat",
            "lon",
            F.col("speed_mps").alias("speed_in_mps"),
            speed_out.alias("speed_out_mps"),
            (F.col("delta_dist_m") + dist_out_m - direct_m).alias("detour_m"),
        )
    )


def reporting_gaps(pings: DataFrame) -> DataFrame:
    """Find reporting gaps of over five minutes per vehicle and date. Daily statistics count these as driving time."""
    gaps = build_track_steps(pings).filter(F.col("delta_time_s") > MAX_LEG_S)
    return gaps.select(
        "vehicle_number",
        clock_time("prev_clock_s").alias("gap_start"),
        F.col("ping_time").alias("gap_end"),
        F.col("delta_time_s").alias("gap_s"),
        F.col("delta_dist_m").alias("moved_m"),
        F.col("prev_line").alias("line_before"),
        F.col("line").alias("line_after"),
    )


def fault_counts(pings: DataFrame) -> DataFrame:
    """Count pings and occurrences of each fault in :data:`FAULTS` per vehicle.

    A timestamp is a clock error if it is unparseable, later than the file's arrival, or over an hour before the
    service day. Late-arriving files are not a tracker fault and are not counted.
    """
    min_valid_time = parse_day("service_day").cast("timestamp_ntz") - seconds(HOUR_S)
    is_valid_time = parse_timestamp("ping_time").between(
        min_valid_time, F.col("landed_at")
    )
    distinct_pings = (
        pings.filter("vehicle_number IS NOT NULL")
        .groupBy("vehicle_number", "ping_time", "lat", "lon")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(is_valid_time).alias("right_clocks"),
        )
    )
    counts = distinct_pings.groupBy("vehicle_number").agg(
        F.sum("copies").alias("pings"),
        F.expr("sum(copies - right_clocks)").alias("clock_errors"),
        F.expr("sum(copies - 1)").alias("repeats"),
        F.sum(F.when(in_service_area(), 0).otherwise(F.col("copies"))).alias(
            "lost_positions"
        ),
    )
    jumps = (
        build_track_steps(pings, before_s=_MAX_JUMP_S)
        .filter(F.col("on_date") & (F.col("speed_mps") > MAX_SPEED_MPS))
        .groupBy("vehicle_number")
        .agg(F.count("*").alias("jumps"))
    )
    return (
        counts.join(jumps, "vehicle_number", "left")
        .fillna(0, ["jumps"])
        .select("vehicle_number", "pings", *FAULTS)
    )


def _stabilized_rate(fault: str) -> Column:
    """Apply the arcsine transform to a fault rate, which stabilizes its sampling variance at ``1 / (4 * pings)``."""
    return F.expr(f"asin(sqrt({fault} / pings))")


def _excess_z_score(fault: str, q1: float, median: float, q3: float) -> Column:
    robust_std = (q3 - q1) / _IQR_PER_STANDARD_DEVIATION
    return F.greatest(
        (_stabilized_rate(fault) - median)
        / F.sqrt(robust_std**2 + 0.25 / F.col("pings")),
        F.lit(0.0),
    )


def tracker_scores(pings: DataFrame) -> DataFrame:
    """Rank all vehicles by fault-rate anomaly score and report the most anomalous fault for each.

    Each rate becomes a z-score against the fleet median, scaled by the fleet's spread and the sampling error for
    the vehicle's ping count, so a single fault in a small sample does not rank first. ``score`` is the Euclidean
    norm of the positive z-scores, and is 0 if no rate exceeds the median.
    """
    counts = materialize(fault_counts(pings))
    fleet_quartiles = counts.agg(
        *(
            F.percentile_approx(_stabilized_rate(fault), [0.25, 0.5, 0.75])
            for fault in FAULTS
        )
    ).first()
    z_scores = {
        fault: _excess_z_score(fault, *(quartiles or (0.0, 0.0, 0.0)))
        for fault, quartiles in zip(FAULTS, fleet_quartiles)
    }
    score = F.sqrt(reduce(add, (z_score * z_score for z_score in z_scores.values())))
    top_fault = F.greatest(
        *(
            F.struct(z_score.alias("excess"), F.lit(fault).alias("fault"))
            for fault, z_score in z_scores.items()
        )
    )
    scored = counts.withColumns(
        {"score": score, "main_fault": F.when(score > 0, top_fault.fault)}
    )
    ranked = with_row_index(scored, [], [F.desc("score"), "vehicle_number"], "ahead")
    return ranked.select((F.col("ahead") + 1).alias("place"), *scored.columns)
