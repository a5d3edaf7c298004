"""Infer each line's usual route and detect deviations from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.analytics.trips import line_termini, assign_steps_to_pieces
from fleetpace.analytics.vehicles import DUTY_BREAK_S, driven_m, duty_steps
from fleetpace.functions.clock import clock_time
from fleetpace.functions.geo import equirectangular_m, grid_index
from fleetpace.functions.measures import overall_kmph
from fleetpace.functions.text import is_non_empty
from fleetpace.operators.skew import join_lookup
from fleetpace.operators.tracks import (
    PIECE_KEY,
    get_run_starts,
    summarize_runs,
    with_piece_no,
)
from fleetpace.session import materialize, materialize_as_parquet

POINT_SPACING_M = 200.0

# Cells of about 110 by 135 metres. A cell is on a line's usual route if at least one in N of its duties visits it.
ROUTE_CELLS_PER_DEGREE = {"lat": 1000, "lon": 500}
USUAL_ROUTE_ONE_IN_N = 5

_ROUTE_KEYS = ["line", "direction"]

# A tile is 8 by 8 cells, so any subset of its cells fits in a 64-bit mask with one byte per row.
_TILE_CELLS = 64
_LINE_TILE_KEYS = ["line", "tile_y", "tile_x"]


def _end_points(routes: DataFrame, termini: DataFrame) -> DataFrame:
    """Return each route's termini as extra sections that sort before its first section and after its last."""
    a, b = (
        F.struct(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lon").alias("lon"))
        for end in "ab"
    )
    origin, destination = (
        F.when(F.col("direction") == direction, b).otherwise(a)
        for direction in ("b_to_a", "a_to_b")
    )
    endpoints = F.array(
        origin.withField("section", F.lit(-1)),
        destination.withField("section", F.col("sections") + 1),
    )
    return routes.join(termini, "line").select(*_ROUTE_KEYS, F.inline(endpoints))


def route_shapes(
    pings: DataFrame,
    termini: DataFrame | None = None,
    spacing_m: float = POINT_SPACING_M,
) -> DataFrame:
    """Build each line's terminus-to-terminus path per direction, with the distance and speed along it.

    Intermediate points are about ``spacing_m`` metres apart. Each is the median of the fixes at the same fraction of
    trip length. Using fractions aligns trips regardless of speed, and medians are robust to detours and GPS outliers.
    """
    termini = materialize(line_termini(pings)) if termini is None else termini
    steps = assign_steps_to_pieces(
        pings, termini, ["lat", "lon", "is_leg", "delta_dist_m", "delta_time_s"]
    ).filter("kind = 'trip'")
    section_count = F.ceil(F.percentile_approx("piece_m", 0.5) / spacing_m).alias(
        "sections"
    )
    routes = materialize(steps.filter("opens").groupBy(*_ROUTE_KEYS).agg(section_count))
    sections = (
        join_lookup(steps.filter("is_leg AND done_m > 0"), routes, _ROUTE_KEYS)
        .groupBy(
            *_ROUTE_KEYS,
            F.expr("least(ceil(done_m / piece_m * sections), sections)").alias(
                "section"
            ),
        )
        .agg(
            *(F.percentile_approx(axis, 0.5).alias(axis) for axis in ("lat", "lon")),
            overall_kmph().alias("speed_kmph"),
            F.count("*").alias("fixes"),
        )
    )
    points = sections.unionByName(
        _end_points(routes, termini), allowMissingColumns=True
    )
    route_window = Window.partitionBy(*_ROUTE_KEYS).orderBy("section")
    step_km = (
        equirectangular_m(
            "lat",
            F.lag("lat").over(route_window),
            "lon",
            F.lag("lon").over(route_window),
        )
        / 1000
    )
    return points.withColumn("step_km", F.coalesce(step_km, F.lit(0.0))).select(
        *_ROUTE_KEYS,
        F.row_number().over(route_window).alias("point_no"),
        F.isnull("fixes").alias("is_terminus"),
        "lat",
        "lon",
        F.sum("step_km").over(route_window).alias("along_km"),
        "speed_kmph",
        "fixes",
    )


def _visited_cells(fixes: DataFrame) -> DataFrame:
    """Build a ``cells`` bitmask per duty and tile, covering the cells of the duty's fixes and their neighbours."""
    # The 3 by 3 neighbourhood of a fix has its corner at offsets ``y`` and ``x`` (-2 to 7) in each tile it overlaps.
    neighbourhoods = fixes
    for axis in "yx":
        tiles = F.explode(
            F.expr(
                f"sequence(shiftright(cell_{axis} - 1, 3), shiftright(cell_{axis} + 1, 3))"
            )
        )
        neighbourhoods = neighbourhoods.withColumn(f"tile_{axis}", tiles)
        neighbourhoods = neighbourhoods.withColumn(
            axis, F.expr(f"cell_{axis} - 1 - 8 * tile_{axis}")
        )
    three_row_mask = f"(shiftright(shiftleft(7L, x + 2), 2) & 255) * {0x010101}"
    neighbourhood_mask = F.expr(
        f"IF(y < 0, shiftright({three_row_mask}, -8 * y), shiftleft({three_row_mask}, 8 * y))"
    )
    return (
        neighbourhoods.groupBy(*PIECE_KEY, *_LINE_TILE_KEYS)
        .agg(F.bit_or(neighbourhood_mask).alias("cells"))
        .join(get_run_starts(fixes, DUTY_BREAK_S), list(PIECE_KEY))
        .groupBy("vehicle_number", "first_s", *_LINE_TILE_KEYS)
        .agg(F.bit_or("cells").alias("cells"))
    )


def _usual_route_cells(fixes: DataFrame) -> DataFrame:
    """Build a bitmask per line and tile of the ``cells`` visited by at least one in ``USUAL_ROUTE_ONE_IN_N`` duties."""
    duties = materialize(fixes.groupBy("line").agg(F.count_if("opens").alias("duties")))
    bit_sums_sql = ", ".join(f"sum(getbit(cells, {bit}))" for bit in range(_TILE_CELLS))
    visits = (
        _visited_cells(fixes)
        .groupBy(*_LINE_TILE_KEYS)
        .agg(F.expr(f"array({bit_sums_sql})").alias("passes"))
    )
    bits = F.expr(
        f"transform(passes, (n, bit) -> IF(n * {USUAL_ROUTE_ONE_IN_N} >= duties, shiftleft(1L, bit), 0L))"
    )
    route_mask = F.aggregate(
        bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
    )
    return (
        join_lookup(visits, duties, ["line"])
        .select(*_LINE_TILE_KEYS, route_mask.alias("cells"))
        .filter("cells != 0")
    )


def _with_on_route(
    fixes: DataFrame, route_cells: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add ``on_route``: whether (``cell_y``, ``cell_x``) is on the usual route. ``prefix`` applies to all three names."""
    tile_columns = {
        f"tile_{axis}": F.shiftright(f"{prefix}cell_{axis}", 3) for axis in "yx"
    }
    on_route = F.expr(
        f"getbit(cells, ({prefix}cell_y & 7) * 8 + ({prefix}cell_x & 7)) <=> 1"
    )
    joined = join_lookup(
        fixes.withColumns(tile_columns), route_cells, _LINE_TILE_KEYS, "left"
    )
    return joined.withColumn(f"{prefix}on_route", on_route).drop(*tile_columns, "cells")


def detect_deviations(pings: DataFrame, min_fixes: int = 3) -> DataFrame:
    """Find runs of at least ``min_fixes`` fixes in a duty that lie off the line's usual route, regardless of duration.

    A run at the start of a duty is the pull-out from the depot and is excluded. ``lat`` and ``lon`` are the run's
    start position, and ``rejoined`` indicates whether the duty continued afterwards.
    """
    cell_columns = {
        prefix + name: grid_index(prefix + axis, ROUTE_CELLS_PER_DEGREE[axis])
        for prefix in ("", "prev_")
        for name, axis in (("cell_y", "lat"), ("cell_x", "lon"))
    }
    steps = duty_steps(pings).filter(F.col("on_date") & is_non_empty("line"))
    gridded_steps = with_piece_no(
        steps.withColumns(
            {**cell_columns, "km": driven_m() / 1000, "opens": F.col("begins_duty")}
        )
    )
    columns = (
        *PIECE_KEY,
        "clock_s",
        "opens",
        "begins_duty",
        "ends_duty",
        "line",
        "brigade",
        "lat",
        "lon",
        "km",
        *cell_columns,
    )
    fixes = materialize_as_parquet(gridded_steps.select(*columns))
    route_cells = materialize(_usual_route_cells(fixes))
    # Each fix already carries the previous fix's cell, so only the off-route fixes need to be sorted again.
    off_route = materialize_as_parquet(
        _with_on_route(fixes, route_cells).filter("NOT on_route")
    )
    run_fixes = _with_on_route(off_route, route_cells, "prev_").withColumn(
        "opens", F.expr("begins_duty OR prev_on_route")
    )
    sums = {
        "fixes": F.lit(1),
        "dist_km": F.when(F.col("opens"), 0.0).otherwise(F.col("km")),
    }
    runs = summarize_runs(
        run_fixes,
        DUTY_BREAK_S,
        sums,
        ["line", "brigade", "ends_duty"],
        ["lat", "lon", "begins_duty"],
    )
    return runs.filter((F.col("fixes") >= min_fixes) & ~F.col("begins_duty")).select(
        "vehicle_number",
        clock_time("first_s").alias("start_time"),
        clock_time("last_s").alias("end_time"),
        "line",
        "brigade",
        "lat",
        "lon",
        *sums,
        (~F.col("ends_duty")).alias("rejoined"),
    )
