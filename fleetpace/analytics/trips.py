"""Infer termini, trips and layovers from GPS positions, since no timetable is available.

A line's termini are the locations where its buses lay over. Each duty is split at every terminus arrival and
departure into contiguous pieces with no limit on duration. The ``kind`` of a piece is one of:

- ``layover``: from the first to the last fix of a stay at a terminus.
- ``trip``: from one terminus to the other, or one full loop on a line with a single terminus.
- ``partial``: between a terminus and the start or end of the duty.
- ``unassigned``: anything else, with a ``reason``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.analytics.vehicles import (
    DUTY_BREAK_S,
    driven_m,
    duty_steps,
    detect_standstills,
)
from fleetpace.functions.clock import clock_time
from fleetpace.functions.geo import equirectangular_m, grid_cell
from fleetpace.functions.measures import weather_band
from fleetpace.functions.text import is_non_empty
from fleetpace.operators.distributions import exact_quantiles
from fleetpace.operators.skew import join_lookup
from fleetpace.operators.tracks import (
    MAX_LEG_S,
    MAX_SPEED_MPS,
    STANDING_MPS,
    TRACK_KEY,
    track_window,
    with_runs,
)
from fleetpace.operators.weather_join import with_hourly_weather
from fleetpace.session import materialize

LAYOVER_CELLS_PER_DEGREE = 400
TERMINUS_RADIUS_M = 200.0
PULL_IN_S = 60

# Both termini have similar layover counts. A location below this fraction of the busiest is a depot or traffic jam.
SECOND_TERMINUS_SHARE = 0.2

_PIECE_COLUMNS = (
    "vehicle_number",
    "line",
    "brigade",
    "kind",
    "direction",
    "reason",
    "from_terminus",
    "to_terminus",
)


def _is_near_busiest_cell(is_candidate: Column) -> Column:
    """Flag candidate cells within the terminus radius of the line's candidate cell with the most layovers."""
    cell = F.when(is_candidate, F.struct("layovers", "lon", "lat"))
    busiest = F.max(cell).over(Window.partitionBy("line"))
    return is_candidate & (
        equirectangular_m("lat", busiest.lat, "lon", busiest.lon) <= TERMINUS_RADIUS_M
    )


def _aggregate_terminus(flag_col: str) -> Column:
    """Aggregate the flagged cells into their layover-weighted centroid and total layover count."""
    layovers = F.when(F.col(flag_col), F.col("layovers"))
    centroid = (
        (F.sum(layovers * F.col(axis)) / F.sum(layovers)).alias(axis)
        for axis in ("lon", "lat")
    )
    return F.struct(*centroid, F.sum(layovers).alias("layovers")).alias(flag_col)


def line_termini(pings: DataFrame) -> DataFrame:
    """Infer the number and positions of each named line's termini from its most frequent layover locations.

    With two termini, ``a`` is the western one. A line with a single layover location is a loop and has only ``a``.
    A line with no observed standstills has neither.
    """
    # The windows see one row per line and grid cell, regardless of the number of buses.
    candidates = (
        detect_standstills(pings)
        .withColumns(grid_cell(LAYOVER_CELLS_PER_DEGREE))
        .groupBy("line", "cell_y", "cell_x")
        .agg(
            F.avg("lon").alias("lon"),
            F.avg("lat").alias("lat"),
            F.count("*").alias("layovers"),
        )
        .withColumn("first", _is_near_busiest_cell(F.lit(True)))
        .withColumn("second", _is_near_busiest_cell(~F.col("first")))
        .groupBy("line")
        .agg(_aggregate_terminus("first"), _aggregate_terminus("second"))
    )
    has_two_termini = F.col("second.layovers") >= SECOND_TERMINUS_SHARE * F.col(
        "first.layovers"
    )
    termini = {
        "a": F.when(has_two_termini, F.least("first", "second")).otherwise(
            F.col("first")
        ),
        "b": F.when(has_two_termini, F.greatest("first", "second")),
    }
    lines = pings.filter(is_non_empty("line")).select("line").distinct()
    return lines.join(candidates, "line", "left").select(
        "line",
        F.when(has_two_termini, 2)
        .when(F.isnotnull("first"), 1)
        .otherwise(0)
        .alias("termini"),
        *(
            terminus[name].alias(f"{end}_{name}")
            for end, terminus in termini.items()
            for name in ("lat", "lon", "layovers")
        ),
    )


def _with_terminus_sightings(steps: DataFrame) -> DataFrame:
    """Add a ``seen_at`` column with the terminus matched to each fix.

    Some routes pass their terminus before ending there, so nearby fixes are ignored in the minutes around a stop at
    that terminus, except while pulling in or out. A late bus that turns around without stopping is still matched.
    """
    radius = F.least(
        F.lit(TERMINUS_RADIUS_M),
        equirectangular_m("a_lat", "b_lat", "a_lon", "b_lon") / 4,
    )
    at_a, at_b = (
        equirectangular_m("lat", f"{end}_lat", "lon", f"{end}_lon") <= radius
        for end in "ab"
    )
    window = track_window()
    is_stationary = F.col("is_leg") & (F.col("speed_mps") < STANDING_MPS)
    stops = (
        F.col("stop"),
        *(
            F.expr(f"{window_fn}(stop) IGNORE NULLS").over(window)
            for window_fn in ("lag", "lead")
        ),
    )
    gap_s = F.least(
        *(
            F.when(stop.near == F.col("near"), F.abs(stop.clock_s - F.col("clock_s")))
            for stop in stops
        )
    )
    return (
        steps.withColumn("near", F.when(at_a, "a").when(at_b, "b"))
        .withColumn(
            "stop",
            F.when(
                is_stationary | F.lead(is_stationary).over(window),
                F.struct("near", "clock_s"),
            ),
        )
        .withColumn(
            "seen_at",
            F.when(gap_s.between(PULL_IN_S + 1, MAX_LEG_S), None).otherwise(
                F.col("near")
            ),
        )
        .drop("near", "stop")
    )


def _with_terminus(steps: DataFrame) -> DataFrame:
    """Add each step's start and end terminus. An isolated GPS spike does not count as an arrival or departure."""
    is_jump = F.expr(
        f"(delta_time_s <= {MAX_LEG_S} AND speed_mps > {MAX_SPEED_MPS}) IS TRUE AND NOT begins_duty"
    )
    seen_at, window = F.col("seen_at"), track_window()
    is_spike = is_jump & F.lead(is_jump, default=False).over(window)
    return (
        _with_terminus_sightings(steps)
        .withColumn(
            "to_terminus",
            F.when(is_spike, F.lag(seen_at).over(window)).otherwise(seen_at),
        )
        .withColumn("from_terminus", F.lag("to_terminus").over(window))
        .drop("seen_at")
    )


def _classify_steps(steps: DataFrame) -> DataFrame:
    origin = F.col("from_terminus")
    destination = F.col("to_terminus")
    is_loop_line = F.col("termini") == 1
    # A single outlier fix outside the terminus produces two steps and must not count as a loop.
    is_full_loop = is_loop_line & (origin == destination) & (F.col("run.steps") > 2)
    kind = (
        F.when(F.col("stays"), "layover")
        .when((origin != destination) | is_full_loop, "trip")
        .when(origin.isNull() != destination.isNull(), "partial")
        .otherwise("unassigned")
    )
    direction = (
        F.when(is_loop_line, "loop")
        .when((origin == "a") | (destination == "b"), "a_to_b")
        .otherwise("b_to_a")
    )
    reason = (
        F.when(~is_non_empty("line"), "no_line")
        .when(~F.col("has_terminus"), "no_termini")
        .when(origin.isNull(), "no_terminus_reached")
        .otherwise("turned_back")
    )
    labels = {
        "direction": F.when(F.col("kind").isin("trip", "partial"), direction),
        "reason": F.when(F.col("kind") == "unassigned", reason),
    }
    return steps.withColumn("kind", kind).withColumns(labels)


def assign_steps_to_pieces(
    pings: DataFrame,
    termini: DataFrame | None = None,
    passthrough_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Annotate each step within a duty with its line's termini and the attributes of its piece.

    A piece spans ``start_s`` to ``end_s`` and covers ``piece_m`` metres; ``done_m`` is the cumulative distance at the
    step. ``termini`` has the schema of :func:`line_termini`, which computes it if omitted. The steps are materialized,
    so limit ``passthrough_cols`` to the step and terminus columns you need. By default, all are retained.
    """
    termini = materialize(line_termini(pings)) if termini is None else termini
    # Look back two fixes, plus the minutes before them, to determine whether a date's first step starts a piece.
    steps = _with_terminus(
        join_lookup(
            duty_steps(pings, 2 * DUTY_BREAK_S + 3 * MAX_LEG_S),
            termini,
            ["line"],
            "left",
        )
    )
    window = track_window()
    continues_layover = F.col("stays") & F.lag("stays").over(window)
    flagged_steps = (
        steps.withColumn("stays", F.expr("(from_terminus = to_terminus) IS TRUE"))
        .withColumn("first_of_duty", F.lag("begins_duty").over(window))
        .withColumn(
            "opens",
            F.col("first_of_duty")
            | (F.isnotnull("from_terminus") & ~continues_layover),
        )
        .filter("on_date AND NOT begins_duty")
        .withColumns({"has_terminus": F.isnotnull("a_lat"), "driven_m": driven_m()})
        .withColumnsRenamed({"ends_duty": "last_of_duty", "prev_clock_s": "start_s"})
        .drop(
            "on_date",
            "begins_duty",
            "prev_lat",
            "prev_lon",
            "prev_line",
            "prev_brigade",
        )
    )
    end_cols = ["to_terminus", "last_of_duty"]
    start_cols = ["from_terminus", "first_of_duty", "start_s"]
    piece_cols = {name: F.col("run")[name] for name in end_cols + start_cols}
    piece_cols |= {
        "end_s": F.col("run.last_s"),
        "piece_m": F.col("run.metres"),
        "done_m": F.col("so_far.metres"),
    }
    if passthrough_cols is not None:
        required_cols = (
            *TRACK_KEY,
            "clock_s",
            "line",
            "termini",
            "has_terminus",
            "opens",
            "stays",
            "driven_m",
        )
        flagged_steps = flagged_steps.select(
            *dict.fromkeys([*required_cols, *end_cols, *start_cols, *passthrough_cols])
        )
    runs = with_runs(
        flagged_steps,
        DUTY_BREAK_S,
        {"steps": F.lit(1), "metres": F.col("driven_m")},
        end_cols,
        start_cols,
    )
    return _classify_steps(runs.withColumns(piece_cols)).drop(
        "run", "so_far", "stays", "has_terminus", "driven_m"
    )


def detect_trips(
    pings: DataFrame, weather: DataFrame, termini: DataFrame | None = None
) -> DataFrame:
    """Return one row per duty piece. The pieces' ``duration_s`` and ``dist_km`` sum to the duty's totals.

    ``coco`` is the weather condition code at the start, and ``conditions`` breaks the duration down by code.
    ``first_of_duty`` and ``last_of_duty`` flag the pieces that start and end the duty.
    """
    piece_key = [*_PIECE_COLUMNS, "first_of_duty", "last_of_duty", "start_s", "end_s"]
    pieces = (
        with_hourly_weather(assign_steps_to_pieces(pings, termini), weather, ["coco"])
        .groupBy(*piece_key, "coco")
        .agg(
            F.sum("delta_time_s").alias("running_s"), F.max("piece_m").alias("piece_m")
        )
        .groupBy(*piece_key)
        .agg(
            (F.max("piece_m") / 1000).alias("dist_km"),
            F.sort_array(F.collect_list(F.struct("coco", "running_s"))).alias(
                "conditions"
            ),
        )
    )
    return with_hourly_weather(pieces, weather, ["coco"], "start_s").select(
        *_PIECE_COLUMNS,
        clock_time("start_s").alias("start_time"),
        clock_time("end_s").alias("end_time"),
        F.expr("end_s - start_s").alias("duration_s"),
        "dist_km",
        "coco",
        "conditions",
        "first_of_duty",
        "last_of_duty",
    )


def running_times(pieces: DataFrame) -> DataFrame:
    """Compute median and 90th-percentile trip time per line, direction and weather band for timetable planning.

    ``pieces`` is the output of :func:`detect_trips`. Each complete trip is assigned to its worst weather band.
    """
    band = weather_band(F.array_max("conditions.coco"), unknown="unknown").alias("band")
    durations = materialize(
        pieces.filter("kind = 'trip'").select("line", "direction", band, "duration_s")
    )
    summary = exact_quantiles(
        durations,
        ["line", "direction", "band"],
        "duration_s",
        {"median_s": 0.5, "p90_s": 0.9},
    )
    return summary.withColumnRenamed("n", "trips")


def layover_times(pieces: DataFrame) -> DataFrame:
    """Compute layover duration statistics per line and weather band at arrival.

    ``pieces`` is the output of :func:`detect_trips`. Only layovers with an observed arrival and departure are included.
    """
    complete_layovers = pieces.filter(
        "kind = 'layover' AND NOT first_of_duty AND NOT last_of_duty"
    )
    durations = materialize(
        complete_layovers.select(
            "line", weather_band(unknown="unknown").alias("band"), "duration_s"
        )
    )
    quantiles = {"p10_s": 0.1, "median_s": 0.5, "p90_s": 0.9}
    mean = F.avg("duration_s").alias("mean_s")
    return exact_quantiles(
        durations, ["line", "band"], "duration_s", quantiles, [mean]
    ).withColumnRenamed("n", "layovers")
