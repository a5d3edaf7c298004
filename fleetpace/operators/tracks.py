"""Cleaned vehicle tracks.

A *fix* is a ping with a vehicle number, a valid timestamp and a position in the service area. Fixes are
deduplicated per vehicle and second, keeping the first by position, line and brigade. A *step* pairs a
fix with the vehicle's previous one, and a *leg* is a step with a plausible speed and no reporting gap.

Tracks are partitioned by vehicle and calendar date, which limits each partition to one fix per second of its day.
Fixes near midnight are also copied to the adjacent date. This lets windows cross date boundaries
with a single shuffle, without collecting a vehicle's entire history in one task.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetpace.functions.clock import DAY_S, period_number
from fleetpace.functions.geo import equirectangular_m, in_service_area
from fleetpace.functions.text import nulls_last
from fleetpace.operators.pings import parse_ping_times, vehicle_date_keys
from fleetpace.operators.skew import repartition_by_row_count, split_and_count
from fleetpace.schemas import REPORT_COLUMNS
from fleetpace.session import materialize_as_parquet

MAX_LEG_S = 300
MAX_SPEED_MPS = 30.0
STANDING_MPS = 0.5
TRACK_KEY = ("vehicle_number", "track_date")
PIECE_KEY = (*TRACK_KEY, "piece_no")

_RUN_KEY = ("vehicle_number", "complete_run", "run_no")


def track_window() -> WindowSpec:
    """Return a time-ordered window per vehicle and date. Applying it to fixes needs no additional shuffle."""
    return Window.partitionBy(*TRACK_KEY).orderBy("clock_s")


def _filter_valid_pings(pings: DataFrame) -> DataFrame:
    return parse_ping_times(
        pings.filter(F.isnotnull("vehicle_number") & in_service_area()).select(
            *REPORT_COLUMNS
        )
    )


def _deduplicate_oversized_tracks(
    regular: DataFrame, oversized: DataFrame | None
) -> DataFrame:
    """Return valid pings, deduplicating each oversized track to one per second before it is shuffled to one task."""
    valid_pings = _filter_valid_pings(regular)
    if oversized is None:
        return valid_pings
    min_ping = F.min(F.struct("lat", "lon", *nulls_last("line", "brigade"))).alias(
        "least"
    )
    deduplicated = (
        _filter_valid_pings(oversized)
        .groupBy("vehicle_number", "ping_time", "clock_s")
        .agg(min_ping)
    )
    return valid_pings.unionByName(
        deduplicated.select("*", "least.*").select(*valid_pings.columns)
    )


def build_track_fixes(
    pings: DataFrame, before_s: int = 0, after_s: int = 0
) -> DataFrame:
    """Return fixes by ``track_date``, including those up to ``before_s`` before and ``after_s`` after that date.

    ``on_date`` is true on a fix's own date and false on copies that only provide window context.
    """
    clock_s = F.col("clock_s")
    day_numbers = F.sequence(
        period_number(clock_s - after_s, DAY_S),
        period_number(clock_s + before_s, DAY_S),
    )
    dedup_window = track_window().orderBy(
        "clock_s", "lat", "lon", F.asc_nulls_last("line"), F.asc_nulls_last("brigade")
    )
    regular, oversized, ping_count = split_and_count(pings, vehicle_date_keys())
    dated_pings = (
        _deduplicate_oversized_tracks(regular, oversized)
        .withColumn("track_date", F.explode(day_numbers))
        .withColumn("track_date", F.date_from_unix_date("track_date"))
    )
    return (
        repartition_by_row_count(dated_pings, TRACK_KEY, ping_count)
        .withColumn("_repeat", F.lag("clock_s").over(dedup_window).eqNullSafe(clock_s))
        .filter("NOT _repeat")
        .drop("_repeat")
        .withColumn(
            "on_date", period_number(clock_s, DAY_S) == F.unix_date("track_date")
        )
    )


def build_track_steps(
    pings: DataFrame, before_s: int = 0, after_s: int = 0
) -> DataFrame:
    """Extend :func:`build_track_fixes` with the previous fix, time and distance deltas, speed and ``is_leg``."""
    window = track_window()
    lag_columns = {
        f"prev_{name}": F.lag(name).over(window)
        for name in ("clock_s", "lat", "lon", "line", "brigade")
    }
    delta_columns = {
        "delta_time_s": F.expr("clock_s - prev_clock_s"),
        "delta_dist_m": equirectangular_m("lat", "prev_lat", "lon", "prev_lon"),
    }
    return (
        build_track_fixes(pings, before_s, after_s)
        .withColumns(lag_columns)
        .withColumns(delta_columns)
        .withColumn("speed_mps", F.try_divide("delta_dist_m", "delta_time_s"))
        .withColumn(
            "is_leg",
            F.expr(
                f"(delta_time_s <= {MAX_LEG_S} AND speed_mps <= {MAX_SPEED_MPS}) IS TRUE"
            ),
        )
    )


def track_legs(pings: DataFrame) -> DataFrame:
    """Return one row per leg, with the line, brigade, time, position and ``track_date`` of its end fix."""
    return (
        build_track_steps(pings, before_s=MAX_LEG_S)
        .filter("on_date AND is_leg")
        .drop("on_date", "is_leg")
    )


def with_piece_no(steps: DataFrame) -> DataFrame:
    """Add ``piece_no``, numbering the runs per vehicle and date. Piece 0 continues a run from an earlier date."""
    running_window = track_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return steps.withColumn("piece_no", F.count_if("opens").over(running_window))


def _run_aggregates(
    sums: Iterable[str], last_values: Sequence[str], first_values: Sequence[str]
) -> dict[str, Column]:
    """Return aggregate expressions that work on both individual steps and pre-aggregated pieces."""
    return {
        "first_s": F.min("first_s"),
        "last_s": F.max("last_s"),
        **{name: F.sum(name) for name in sums},
        **{name: F.max_by(name, "last_s") for name in last_values},
        **{name: F.min_by(name, "first_s") for name in first_values},
    }


def _cannot_cross_midnight(last_s: str, max_gap_s: int) -> Column:
    """Check whether a piece ends too early for its run to continue past midnight."""
    return F.pmod(last_s, F.lit(DAY_S)) + max_gap_s < DAY_S


def _aggregate_pieces(
    numbered_steps: DataFrame, max_gap_s: int, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate steps to one row per run and date, with the :data:`_RUN_KEY` columns identifying the run.

    Only the two pieces per date that border midnight need to be ordered across dates.
    """
    pieces = (
        numbered_steps.withColumns(
            {"first_s": F.col("clock_s"), "last_s": F.col("clock_s")}
        )
        .groupBy(*PIECE_KEY)
        .agg(
            F.bool_or("opens").alias("opens"),
            *(value.alias(name) for name, value in aggregates.items()),
        )
    )
    is_complete = F.col("opens") & _cannot_cross_midnight("last_s", max_gap_s)
    window = Window.partitionBy("vehicle_number", "complete_run").orderBy("first_s")
    marked = pieces.withColumn("complete_run", F.when(is_complete, F.col("first_s")))
    return marked.withColumn("run_no", F.count_if("opens").over(window))


def get_run_starts(numbered_steps: DataFrame, max_gap_s: int) -> DataFrame:
    """Return the run start ``first_s``, possibly on an earlier date, for each piece from :func:`with_piece_no`."""
    pieces = _aggregate_pieces(numbered_steps, max_gap_s, _run_aggregates((), (), ()))
    return pieces.select(
        *PIECE_KEY,
        F.min("first_s").over(Window.partitionBy(*_RUN_KEY)).alias("first_s"),
    )


def summarize_runs(
    steps: DataFrame,
    max_gap_s: int,
    sums: Mapping[str, Column],
    last_values: Sequence[str] = (),
    first_values: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each run of a vehicle's steps into one row, regardless of its length.

    ``steps`` must be on their own date, with an ``opens`` flag marking the start of each run. Consecutive steps
    of a run must be at most ``max_gap_s`` apart. The result has ``vehicle_number``, ``first_s``, ``last_s``, the
    ``sums``, the last step's ``last_values`` and the first step's ``first_values``.
    """
    aggregates = _run_aggregates(sums, last_values, first_values)
    runs = _aggregate_pieces(
        with_piece_no(steps).withColumns(sums), max_gap_s, aggregates
    ).groupBy(*_RUN_KEY)
    return runs.agg(*(value.alias(name) for name, value in aggregates.items())).drop(
        "complete_run", "run_no"
    )


def _merge_runs_across_dates(
    steps: DataFrame, sums: Iterable[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Merge the per-piece ``run`` and ``so_far`` aggregates of each step across all pieces of its run."""
    vehicle_window = Window.partitionBy("vehicle_number").orderBy("first_s")
    run_window = Window.partitionBy("vehicle_number", "run_no")
    preceding = run_window.orderBy("first_s").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        steps.filter("clock_s = run.first_s")
        .select(*PIECE_KEY, "run.*")
        .withColumn("run_no", F.count_if(F.col("piece_no") > 0).over(vehicle_window))
        .select(
            *PIECE_KEY,
            F.struct(
                *(
                    value.over(run_window).alias(name)
                    for name, value in aggregates.items()
                )
            ).alias("run"),
            F.struct(
                *(
                    F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(name)
                    for name in sums
                )
            ).alias("before"),
        )
    )
    running_totals = F.struct(
        *((F.col("before")[name] + F.col("so_far")[name]).alias(name) for name in sums)
    )
    return (
        steps.drop("run")
        .join(pieces, list(PIECE_KEY))
        .withColumn("so_far", running_totals)
    )


def with_runs(
    steps: DataFrame,
    max_gap_s: int,
    sums: Mapping[str, Column],
    last_values: Sequence[str] = (),
    first_values: Sequence[str] = (),
) -> DataFrame:
    """Add each step's ``run`` summary (see :func:`summarize_runs`) and running totals within the run (``so_far``).

    Runs within a single date are aggregated without another shuffle. Only steps in pieces that border midnight
    are reshuffled, to merge them with the rest of their run.
    """
    piece_window = Window.partitionBy(*PIECE_KEY).orderBy("clock_s")
    running_window = piece_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = piece_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    piece_aggregates = {
        "first_s": F.first("clock_s"),
        "last_s": F.last("clock_s"),
        **{name: F.sum(value) for name, value in sums.items()},
        **{name: F.last(name) for name in last_values},
        **{name: F.first(name) for name in first_values},
    }
    annotated = with_piece_no(steps).select(
        "*",
        F.struct(
            *(
                value.over(full_window).alias(name)
                for name, value in piece_aggregates.items()
            )
        ).alias("run"),
        F.struct(
            *(
                F.sum(value).over(running_window).alias(name)
                for name, value in sums.items()
            )
        ).alias("so_far"),
    )
    is_complete = (F.col("piece_no") > 0) & _cannot_cross_midnight(
        "run.last_s", max_gap_s
    )
    materialized = materialize_as_parquet(
        annotated.withColumn("_complete", is_complete)
    )
    merged = _merge_runs_across_dates(
        materialized.filter("NOT _complete"),
        sums,
        _run_aggregates(sums, last_values, first_values),
    )
    columns = [*steps.columns, "run", "so_far"]
    return (
        materialized.filter("_complete")
        .select(*columns)
        .unionByName(merged.select(*columns))
    )
