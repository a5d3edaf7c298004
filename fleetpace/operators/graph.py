"""Connected components and shortest paths. Both iterate to an exact result and materialize each iteration."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.operators import kernels
from fleetpace.operators.skew import join_lookup, get_max_group_rows
from fleetpace.session import ScratchTable, materialize

# An edge is just two numbers, so a task can hold far more edges than full rows.
_EDGES_PER_ROW = 10


def _orient_edges(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Orient each edge from the larger ID (``node``) to the smaller (``parent``) and drop self-loops."""
    edges = pairs.select(
        F.greatest(left_col, right_col).alias("node"),
        F.least(left_col, right_col).alias("parent"),
    )
    return edges.filter("node != parent")


def _distinct_edges(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return _orient_edges(pairs, left_col, right_col).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a parent has no other edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbourhoods = _symmetrize_edges(edges).groupBy(F.col("node").alias("parent"))
    min_nodes = neighbourhoods.agg(F.min(F.least("node", "neighbour")).alias("least"))
    return _distinct_edges(
        join_lookup(edges, materialize(min_nodes), ["parent"]), "node", "least"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = materialize(edges.groupBy("node").agg(F.min("parent").alias("least")))
    neighbours = join_lookup(edges, min_parents, ["node"]).select(
        F.col("parent").alias("node"), "least"
    )
    return _distinct_edges(neighbours.unionByName(min_parents), "node", "least")


def connected_components(edges: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return ``(node, component)`` for all nodes except each component's smallest, which is the component ID.

    Each task first contracts as many edges as it can hold. Components spanning tasks are merged by alternating
    large-star and small-star steps (Kiveris et al., 2014), whose number grows logarithmically with graph size.
    """
    parent_edges = _orient_edges(edges, left_col, right_col)
    checkpoint = ScratchTable()
    while True:
        parent_edges = checkpoint.replace(parent_edges)
        num_partitions = (
            math.ceil(
                parent_edges.count()
                / (_EDGES_PER_ROW * get_max_group_rows(parent_edges))
            )
            or 1
        )
        parent_edges = checkpoint.replace(
            parent_edges.coalesce(num_partitions).mapInArrow(
                kernels.contract_partition, parent_edges.schema
            )
        )
        if num_partitions == 1 or _is_star_forest(parent_edges):
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = _small_star(materialize(_large_star(parent_edges)))


def shortest_paths(
    edges: DataFrame, start_node: int, region_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return ``(node, cost)`` for each node reachable from ``start_node`` over ``(source, target, cost)`` edges.

    Node IDs must be integers and costs non-negative. ``region_fn`` assigns nodes to regions whose edges
    fit in one task. Each iteration solves all regions in parallel and then exchanges costs at their boundaries,
    so the iteration count depends on the number of boundaries a path crosses, not on its number of edges.
    """

    def get_region(node_col: str) -> Column:
        return region_fn(F.col(node_col)).cast("bigint").alias("region")

    edges_by_region = materialize(
        edges.select(get_region("source"), "source", "target", "cost")
    )
    best_costs = edges.sparkSession.sql(
        f"SELECT {start_node:d}L AS node, 0D AS cost, true AS pending"
    )
    checkpoint = ScratchTable()
    while not best_costs.filter("pending").isEmpty():
        frontier = best_costs.filter("pending").select(
            get_region("node"), "node", "cost"
        )
        relaxed_costs = (
            edges_by_region.join(frontier.select("region").distinct(), "region", "semi")
            .groupBy("region")
            .cogroup(frontier.groupBy("region"))
            .applyInArrow(
                kernels.relax_region, "node bigint, cost double, solved_in bigint"
            )
            .select(
                "node",
                "cost",
                (get_region("node") != F.col("solved_in")).alias("pending"),
            )
        )
        # Ties on cost keep the existing row, since false sorts first, so the node is not revisited.
        cheapest = F.min(F.struct("cost", "pending")).alias("cheapest")
        candidates = best_costs.withColumn("pending", F.lit(False)).unionByName(
            relaxed_costs
        )
        best_costs = checkpoint.replace(
            candidates.groupBy("node").agg(cheapest).select("node", "cheapest.*")
        )
    return best_costs.drop("pending")
