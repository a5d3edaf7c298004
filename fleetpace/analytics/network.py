"""Graph analytics on the network: lines linked by shared vehicles, and grid cells linked by adjacency or by legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions import ColumnOrName, as_column
from fleetpace.functions.geo import equirectangular_m, grid_index
from fleetpace.functions.text import is_non_empty
from fleetpace.operators.graph import connected_components, shortest_paths
from fleetpace.operators.skew import join_lookup
from fleetpace.operators.tracks import STANDING_MPS
from fleetpace.session import materialize

SITE_CELLS_PER_DEGREE = 2000
MIN_STANDING_LEGS = 3
ROUTE_CELLS_PER_DEGREE = 200
MIN_EDGE_LEGS = 2

# A grid cell has the node ID ``y * _ROW_STRIDE + x``, so nodes sort by y and then by x.
_ROW_STRIDE = 1 << 20

# Shortest paths are solved in square regions with this many cells per side. A leg is at most 9 km long, so the
# number of edges leaving a region is bounded by the grid, not by the data volume.
_REGION_CELLS = 32


def _cell_node_id(lat: str, lon: str, cells_per_degree: int) -> Column:
    return grid_index(lat, cells_per_degree).cast("bigint") * _ROW_STRIDE + grid_index(
        lon, cells_per_degree
    )


def _cell_y(node: ColumnOrName) -> Column:
    return F.floor(as_column(node) / _ROW_STRIDE).cast("int")


def _cell_x(node: ColumnOrName) -> Column:
    return (as_column(node) % _ROW_STRIDE).cast("int")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup(nodes, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def interlined_groups(pings: DataFrame) -> DataFrame:
    """Assign each line to the group of lines it shares vehicles with, directly or transitively."""
    valid_pings = pings.filter(is_non_empty("line") & is_non_empty("vehicle_number"))
    line_vehicles = materialize(
        valid_pings.select(F.col("line").alias("node"), "vehicle_number").distinct()
    )
    # Linking each of a vehicle's lines to its minimum line connects them all with only one edge per line.
    anchors = line_vehicles.groupBy("vehicle_number").agg(F.min("node").alias("anchor"))
    components = connected_components(
        join_lookup(line_vehicles, anchors, ["vehicle_number"]), "node", "anchor"
    )

    members = _with_component(line_vehicles, components)
    groups = members.groupBy("component").agg(
        F.count_distinct("node").alias("group_lines"),
        F.count_distinct("vehicle_number").alias("group_vehicles"),
    )
    lines = join_lookup(
        members.select("node", "component").distinct(),
        materialize(groups),
        ["component"],
    )
    return lines.withColumnsRenamed({"node": "line", "component": "group_line"})


def standstill_sites(legs: DataFrame) -> DataFrame:
    """Find termini and depots by clustering adjacent grid cells in which buses are mostly stationary."""
    is_stationary = F.col("speed_mps") < STANDING_MPS
    # Moving legs are only counted, so they are aggregated into one row per cell with a null vehicle.
    visits = materialize(
        legs.groupBy(
            _cell_node_id("lat", "lon", SITE_CELLS_PER_DEGREE).alias("node"),
            F.when(is_stationary, F.col("vehicle_number")).alias("stander"),
        ).agg(F.count("*").alias("legs"), F.sum("delta_time_s").alias("time_s"))
    )
    cells = materialize(
        visits.groupBy("node")
        .agg(
            F.sum("legs").alias("legs"),
            F.expr("sum(legs) FILTER (WHERE stander IS NOT NULL)").alias("standing"),
        )
        .filter(f"standing >= {MIN_STANDING_LEGS} AND 2 * standing >= legs")
        .select("node")
    )
    forward_neighbours = F.array(
        *(
            F.col("node") + offset
            for offset in (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
        )
    )
    edges = cells.withColumn("neighbour", F.explode(forward_neighbours)).join(
        cells.toDF("neighbour"), "neighbour", "semi"
    )
    sites = _with_component(cells, connected_components(edges, "node", "neighbour"))
    return (
        join_lookup(visits.filter("stander IS NOT NULL"), sites, ["node"])
        .groupBy(
            _cell_y("component").alias("site_y"), _cell_x("component").alias("site_x")
        )
        .agg(
            F.count_distinct("node").alias("cells"),
            F.sum("time_s").alias("standing_s"),
            F.count_distinct("stander").alias("vehicles"),
        )
    )


def travel_times(legs: DataFrame) -> DataFrame:
    """Compute the shortest travel time in seconds from the hub to every reachable cell, at observed speeds.

    The hub is the cell where the most legs end.
    """
    source = _cell_node_id("prev_lat", "prev_lon", ROUTE_CELLS_PER_DEGREE).alias(
        "source"
    )
    target = _cell_node_id("lat", "lon", ROUTE_CELLS_PER_DEGREE).alias("target")
    pace = F.try_divide(F.sum("delta_time_s"), F.sum("delta_dist_m"))
    transitions = materialize(
        legs.groupBy(source, target).agg(
            F.count("*").alias("legs"), pace.alias("s_per_m")
        )
    )

    arrivals = transitions.groupBy("target").agg(F.sum("legs").alias("legs"))
    hub = arrivals.orderBy(F.desc("legs"), "target").first()
    if hub is None:
        return legs.sparkSession.createDataFrame(
            [], "cell_y int, cell_x int, travel_s double"
        )

    centres = (
        (axis(end) + 0.5) / ROUTE_CELLS_PER_DEGREE
        for axis in (_cell_y, _cell_x)
        for end in ("target", "source")
    )
    edges = transitions.filter(f"source != target AND legs >= {MIN_EDGE_LEGS}")
    weighted_edges = edges.withColumn(
        "cost", equirectangular_m(*centres) * F.col("s_per_m")
    )

    # Align the grid so that one region is centred on the hub, where the route network is densest.
    origin_y, origin_x = (
        index - _REGION_CELLS // 2 for index in divmod(hub.target, _ROW_STRIDE)
    )

    def get_region_id(node: Column) -> Column:
        return F.floor(
            (_cell_y(node) - origin_y) / _REGION_CELLS
        ) * _ROW_STRIDE + F.floor((_cell_x(node) - origin_x) / _REGION_CELLS)

    path_costs = shortest_paths(weighted_edges, hub.target, get_region_id)
    return path_costs.select(
        _cell_y("node").alias("cell_y"),
        _cell_x("node").alias("cell_x"),
        F.col("cost").alias("travel_s"),
    )
