"""Single-linkage clustering within groups of any size, without materializing all pairs.

Members are partitioned into *tiles* of bounded size. Each tile runs a vectorised pairwise comparison and emits only
a spanning forest of its edges. A typical group fits in one tile. Larger groups are first split into overlapping
tiles, which connects a large cluster in linear time. Only members that remain outside the largest cluster and
cannot be pruned are then compared with all other members, block by block.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.corpus import materialize
from fleetpace.operators.graph import connected_components
from fleetpace.operators.kernels import contract_partition

Comparison = Callable[[pa.StructArray], np.ndarray]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for tile in batch["members"]:
            doc_ids = tile.values.field("doc_id").to_numpy()
            left, right = np.triu(compare(tile.values.field("item")), 1).nonzero()
            if len(left):
                forests += contract_partition(
                    [
                        pa.record_batch(
                            [doc_ids[left], doc_ids[right]], ["node", "component"]
                        )
                    ]
                )
        if forests:
            yield pa.concat_batches(forests)


def tile_links(members: DataFrame, compare: Comparison, *tile_keys: str) -> DataFrame:
    """Group ``(doc_id, item)`` members by ``tile_keys`` and return ``(node, component)`` spanning forest edges."""
    tiles = members.groupBy(*tile_keys).agg(
        F.collect_list(F.struct("doc_id", "item")).alias("members")
    )
    return tiles.select("members").mapInArrow(
        partial(_link_tiles, compare=compare), "node bigint, component bigint"
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id"), F.col(block_count_col))


def _overlapping_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign each member of a large group to two adjacent tiles in a ring. Other groups use a single tile.

    The member with the smallest ID, often the original document, is replicated to every tile.
    """
    block = _assign_block("blocks")
    tiles = (
        F.when(F.isnull("blocks"), F.array(F.lit(0)))
        .when(
            F.col("doc_id") == F.col("first_id"),
            F.sequence(F.lit(0), F.col("blocks") - 1),
        )
        .otherwise(F.array(block, (block + 1) % F.col("blocks")))
    )
    return members.join(large_groups, "group", "left").withColumn(
        "tile", F.explode(tiles)
    )


def _multi_cluster_groups(labelled: DataFrame) -> DataFrame:
    """Return groups with multiple clusters, their largest (``main``) cluster, and block counts inside and outside it."""
    clusters = labelled.groupBy("group", "component").agg(F.sum("load").alias("load"))
    return (
        clusters.groupBy("group")
        .agg(
            F.count("*").alias("clusters"),
            F.max_by("component", "load").alias("main"),
            F.ceil(F.max("load")).alias("inside"),
            F.greatest(F.ceil(F.sum("load") - F.max("load")), F.lit(1)).alias(
                "outside"
            ),
        )
        .filter("clusters > 1")
    )


def _remaining_tiles(labelled: DataFrame, unresolved_groups: DataFrame) -> DataFrame:
    """Create one tile per pair of blocks in a group, skipping pairs where both are in the main cluster."""
    in_main = F.col("component").eqNullSafe(F.col("main"))
    block = F.when(in_main, F.col("outside") + _assign_block("inside")).otherwise(
        _assign_block("outside")
    )
    partner_count = F.when(in_main, F.col("outside")).otherwise(
        F.col("outside") + F.col("inside")
    )
    return (
        labelled.join(unresolved_groups, "group")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), partner_count - 1)))
        .withColumn("tile", F.sort_array(F.array(block, "partner")))
    )


def cluster_within_groups(
    members: DataFrame,
    compare: Comparison,
    prune: Callable[[DataFrame], DataFrame] = lambda members: members,
) -> DataFrame:
    """Return ``(node, component)`` for each document connected to one with a smaller ID.

    ``component`` is the smallest ID in the cluster. ``members`` has a ``group``, a ``doc_id``, the ``item`` to compare
    and its ``load``, the fraction of a block it occupies. ``compare`` returns the adjacency matrix for an array of
    items. A document may belong to several groups. The result equals that of an all-pairs comparison within each group.

    ``prune`` receives the members of large groups that still have multiple clusters, with their current ``component``.
    It may drop members that cannot link to another component, and set the component to null for members that cannot
    link to one another.
    """
    members = materialize(members.withColumn("load", F.least("load", F.lit(1.0))))
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("blocks"), F.min("doc_id").alias("first_id")
    )
    large_groups = materialize(group_sizes.filter("blocks > 2"))
    initial_edges = tile_links(
        _overlapping_tiles(members, large_groups), compare, "group", "tile"
    )
    components = connected_components(initial_edges, "node", "component")
    labelled = (
        members.join(large_groups, "group", "semi")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    if (
        large_groups.isEmpty()
        or (unresolved_groups := materialize(_multi_cluster_groups(labelled))).isEmpty()
    ):
        return components
    candidates = materialize(prune(labelled.join(unresolved_groups, "group", "semi")))
    remaining_edges = tile_links(
        _remaining_tiles(candidates, materialize(_multi_cluster_groups(candidates))),
        compare,
        "group",
        "tile",
    )
    return connected_components(
        components.unionByName(remaining_edges), "node", "component"
    )
