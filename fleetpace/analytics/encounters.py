"""Detect bus bunching and overlapping brigade assignments without an all-pairs comparison of a line's vehicles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import MINUTE_S, clock_time, period_number
from fleetpace.functions.geo import (
    METRES_PER_DEGREE,
    NARROWEST_LON_DEGREE_M,
    WIDEST_LON_DEGREE_M,
    equirectangular_m,
    grid_cell,
    grid_index,
)
from fleetpace.functions.text import is_non_empty
from fleetpace.operators.skew import join_lookup
from fleetpace.operators.tracks import STANDING_MPS, track_window
from fleetpace.session import materialize, get_shuffle_partitions

BUNCHING_M = 200.0
_BUCKET_SIDE_M = 0.7 * BUNCHING_M
_SEARCH_CELLS_PER_DEGREE = 60
_COURSE_COLUMNS = ("lat", "lon", "north", "east")

_OVERLAP_SLOT_S = 900
_SPANS_PER_SALT = 200


def _position_heading_bucket() -> Column:
    """Bucket by grid square (diagonal below the bunching distance) and heading quadrant (under 90 degrees wide)."""
    heading = F.expr(
        "CASE WHEN east > 0 AND north >= 0 THEN 0 WHEN north > 0 THEN 1 WHEN east < 0 THEN 2 ELSE 3 END"
    )
    grid_row = grid_index("lat", METRES_PER_DEGREE / _BUCKET_SIDE_M).cast("bigint")
    return (
        F.shiftleft(grid_row, 32)
        + grid_index("lon", WIDEST_LON_DEGREE_M / _BUCKET_SIDE_M) * 4
        + heading
    )


def _explode_nearby_cells(coordinate: str, metres_per_degree: float) -> Column:
    radius = 1.001 * BUNCHING_M / metres_per_degree
    bounds = (
        grid_index(F.col(coordinate) + offset, _SEARCH_CELLS_PER_DEGREE)
        for offset in (-radius, radius)
    )
    return F.explode(F.sequence(*bounds))


def _bunched_singleton_buckets(buckets: DataFrame, buses: DataFrame) -> DataFrame:
    """Return the single-bus buckets whose bus is within bunching distance of another heading the same way."""
    search_cells = (
        buckets.filter("buses = 1")
        .withColumn("cell_y", _explode_nearby_cells("lat", METRES_PER_DEGREE))
        .withColumn("cell_x", _explode_nearby_cells("lon", NARROWEST_LON_DEGREE_M))
    )
    candidates = buses.withColumns(
        grid_cell(_SEARCH_CELLS_PER_DEGREE)
    ).withColumnsRenamed({name: f"other_{name}" for name in (*_COURSE_COLUMNS, "spot")})
    return (
        search_cells.join(candidates, ["line", "minute_no", "cell_y", "cell_x"])
        .filter("spot != other_spot AND north * other_north + east * other_east > 0")
        .filter(equirectangular_m("lat", "other_lat", "lon", "other_lon") <= BUNCHING_M)
        .select("line", "minute_no", "spot")
        .distinct()
    )


def detect_bunching(legs: DataFrame) -> DataFrame:
    """Count the minutes that moving buses spent within 200 m of another heading the same way, per line and date.

    Buses in the same position and heading bucket (``spot``) are always bunched and need no comparison. Only buses alone
    in their bucket are joined to nearby grid cells. A cell holds few buckets, so the cost stays linear at any density.
    """
    buses = materialize(
        legs.filter(F.isnotnull("line") & (F.col("speed_mps") >= STANDING_MPS))
        .withColumn("minute_no", period_number("clock_s", MINUTE_S))
        .withColumn("next_minute_no", F.lead("minute_no").over(track_window()))
        .filter("next_minute_no IS DISTINCT FROM minute_no")
        .selectExpr(
            "line",
            "minute_no",
            "lat",
            "lon",
            "lat - prev_lat AS north",
            "lon - prev_lon AS east",
        )
        .withColumn("spot", _position_heading_bucket())
    )
    buckets = buses.groupBy("line", "minute_no", "spot").agg(
        F.count("*").alias("buses"),
        *(F.max(name).alias(name) for name in _COURSE_COLUMNS),
    )
    bucket_counts = buckets.selectExpr(
        "line", "minute_no", "buses", "IF(buses > 1, buses, 0) AS bunched"
    )
    singletons = _bunched_singleton_buckets(buckets, buses).selectExpr(
        "line", "minute_no", "0 AS buses", "1 AS bunched"
    )
    return (
        bucket_counts.unionByName(singletons)
        .groupBy(
            "line",
            clock_time(F.col("minute_no") * MINUTE_S).cast("date").alias("leg_date"),
        )
        .agg(
            F.sum("buses").alias("vehicle_minutes"),
            F.sum("bunched").alias("bunched_minutes"),
        )
    )


def find_brigade_conflicts(fixes: DataFrame) -> DataFrame:
    """Find pairs of vehicles signed on to the same line and brigade at the same time, with the overlap duration.

    Two spans overlap if one starts inside the other, so each span is joined only to those that start in the
    15-minute slots it covers. Slots in which many spans start are salted to spread the join across tasks.
    """
    duty_keys = ["track_date", "line", "brigade"]
    spans = materialize(
        fixes.filter(is_non_empty("line") & is_non_empty("brigade"))
        .groupBy(*duty_keys, "vehicle_number")
        .agg(F.min("clock_s").alias("from_s"), F.max("clock_s").alias("to_s"))
        .filter("from_s < to_s")
    )
    span = F.struct("from_s", "vehicle_number", "to_s")
    first_slot, last_slot = (
        period_number(bound, _OVERLAP_SLOT_S) for bound in ("from_s", "to_s")
    )
    start_slots = spans.select(
        *duty_keys, first_slot.alias("slot"), span.alias("later")
    )
    covered_slots = spans.select(
        *duty_keys,
        F.explode(F.sequence(first_slot, last_slot)).alias("slot"),
        span.alias("earlier"),
    )

    slot_keys = [*duty_keys, "slot"]
    salt_counts = materialize(
        start_slots.groupBy(*slot_keys).agg(
            F.ceil(F.count("*") / _SPANS_PER_SALT).alias("shares")
        )
    )
    num_partitions = get_shuffle_partitions(fixes.sparkSession)

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Fix the partition count: Spark would size partitions by the input spans, but the join can emit far more pairs.
        return (
            join_lookup(df, salt_counts, slot_keys)
            .withColumn("share", salt)
            .repartition(num_partitions, *slot_keys, "share")
        )

    pairs = (
        repartition_with_salt(
            start_slots, F.pmod(F.xxhash64("later.vehicle_number"), "shares")
        )
        .join(
            repartition_with_salt(
                covered_slots, F.explode(F.expr("sequence(0, shares - 1)"))
            ),
            [*slot_keys, "share"],
        )
        .filter("earlier < later AND later.from_s < earlier.to_s")
    )
    vehicle_columns = ("earlier.vehicle_number", "later.vehicle_number")
    end_s = F.least("earlier.to_s", "later.to_s")
    return pairs.select(
        F.col("track_date").alias("fix_date"),
        "line",
        "brigade",
        F.least(*vehicle_columns).alias("vehicle_a"),
        F.greatest(*vehicle_columns).alias("vehicle_b"),
        clock_time("later.from_s").alias("overlap_start"),
        clock_time(end_s).alias("overlap_end"),
        (end_s - F.col("later.from_s")).alias("overlap_s"),
    )
