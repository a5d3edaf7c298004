"""Detect street closures from detours that several buses take at the same place and time."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import hour_number
from fleetpace.functions.geo import grid_index
from fleetpace.operators.graph import connected_components
from fleetpace.operators.skew import join_lookup
from fleetpace.session import materialize_as_parquet

# Cells of about 550 by 340 metres, since a bus drives a few hundred metres between two reports.
CLOSURE_CELLS_PER_DEGREE = 200

# Each (hour, cell) pair has the node ID ``(hour * _GRID_SIZE + y) * _GRID_SIZE + x``.
# Within the service area, y and x are always below ``_GRID_SIZE``.
_GRID_SIZE = 1 << 14
_NEIGHBOUR_OFFSETS = [
    (hour * _GRID_SIZE + y) * _GRID_SIZE + x
    for hour, y, x in product((-1, 0, 1), repeat=3)
]


def street_closures(deviations: DataFrame, min_vehicles: int = 3) -> DataFrame:
    """Return one row per cluster of detours involving at least ``min_vehicles`` buses, regardless of duration.

    ``deviations`` comes from :func:`fleetpace.analytics.routes.detect_deviations`. Deviations that never rejoin the
    route lead to a depot and are excluded. Detours are clustered transitively if they start in the same or adjacent
    grid cells, in the same or consecutive hours. ``lat`` and ``lon`` are their mean start position, and
    ``first_line`` is the line of the earliest detour.
    """
    y, x = (grid_index(axis, CLOSURE_CELLS_PER_DEGREE) for axis in ("lat", "lon"))
    node = (hour_number("start_time").cast("bigint") * _GRID_SIZE + y) * _GRID_SIZE + x
    detours = materialize_as_parquet(
        deviations.filter("rejoined").withColumn("node", node)
    )

    # Link cells rather than detours, so the edge count does not grow with the number of detours per cell.
    nodes = detours.select("node").distinct()
    forward_neighbour = F.explode(
        F.array(
            *(F.col("node") + offset for offset in _NEIGHBOUR_OFFSETS if offset > 0)
        )
    )
    edges = nodes.withColumn("other", forward_neighbour).join(
        nodes.toDF("other"), "other", "semi"
    )
    return (
        join_lookup(
            detours, connected_components(edges, "node", "other"), ["node"], "left"
        )
        .groupBy(F.coalesce("component", "node").alias("closure"))
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.min(F.struct("start_time", "line"))["line"].alias("first_line"),
            F.count_distinct("line").alias("lines"),
            F.count_distinct("vehicle_number").alias("vehicles"),
            F.count("*").alias("detours"),
            F.sum("dist_km").alias("detour_km"),
        )
        .filter(F.col("vehicles") >= min_vehicles)
        .drop("closure")
    )
