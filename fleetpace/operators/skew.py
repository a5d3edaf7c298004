"""Skew-safe ordered windows and joins.

A window processes each group in a single task, and a shuffle join does the same for each key. Skewed
keys are common in fleet data, e.g. null vehicle numbers or a heavily duplicated report.
These operators first count the rows per group, reading only the key columns. Regular groups then use
the standard plan, and only oversized groups incur the cost of splitting. Both paths return the same rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetpace.functions import ColumnOrName
from fleetpace.session import materialize, get_shuffle_partitions

MAX_GROUP_ROWS = "spark.fleetpace.maxGroupRows"
ROWS_PER_TASK = "spark.fleetpace.rowsPerTask"
MAX_BROADCAST_BYTES = "spark.fleetpace.maxBroadcastBytes"
_DEFAULT_LIMITS = {
    MAX_GROUP_ROWS: 100_000,
    ROWS_PER_TASK: 500_000,
    MAX_BROADCAST_BYTES: 32 * 1024 * 1024,
}

# Above this many oversized groups, their hashes are joined from a table instead of inlined in the plan.
MAX_LISTED_GROUPS = 2000


def _get_limit(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def get_max_group_rows(df: DataFrame) -> int:
    """Return the configured maximum number of rows a task may hold for a single group."""
    return _get_limit(df, MAX_GROUP_ROWS)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated ``row_count``.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions, so sorts and hash
    tables would otherwise grow until they spill. Windows and aggregations that include the keys reuse this shuffle.
    """
    rows_per_task = _get_limit(df, ROWS_PER_TASK)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if row_count <= rows_per_task:
        return df
    return df.repartition(cores * math.ceil(row_count / (rows_per_task * cores)), *keys)


def _group_hash(keys: Sequence[ColumnOrName]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, spread: Column
) -> DataFrame:
    """Join with salted keys where ``spread`` is true, replicating the matching lookup rows for each salt."""
    num_salts = F.when(spread, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    # Salt by input partition ID because, unlike a random number, it is stable across task retries.
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


_SkewMarker = Callable[[DataFrame, Column], DataFrame]


def _count_groups(
    df: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[int, _SkewMarker | None]:
    """Return the total row count and the marker from :func:`_build_oversized_marker`."""
    sizes = df.groupBy(_group_hash(keys).alias("_hash")).count()
    is_oversized = F.col("count") > get_max_group_rows(df)
    hashes = F.sort_array(F.collect_list(F.when(is_oversized, F.col("_hash"))))
    ((row_count, collected_hashes),) = sizes.agg(
        F.sum("count"), F.slice(hashes, 1, MAX_LISTED_GROUPS + 1)
    ).collect()
    return row_count or 0, _build_oversized_marker(
        sizes.filter(is_oversized).select("_hash"), collected_hashes
    )


def _build_oversized_marker(
    hashes: DataFrame, collected_hashes: list[int]
) -> _SkewMarker | None:
    """Return a function that adds an ``_oversized`` flag by group hash, or None if no group is oversized."""
    if not collected_hashes:
        return None
    if len(collected_hashes) <= MAX_LISTED_GROUPS:
        return lambda df, group_hash: df.withColumn(
            "_oversized", group_hash.isin(collected_hashes)
        )

    lookup = materialize(hashes.withColumn("_oversized", F.lit(True)))
    can_broadcast = _fits_broadcast(lookup)

    def mark_oversized(df: DataFrame, group_hash: Column) -> DataFrame:
        hashed = df.withColumn("_hash", group_hash)
        if can_broadcast:
            marked = hashed.join(F.broadcast(lookup), "_hash", "left")
        else:
            marked = _salted_join(hashed, lookup, ["_hash"], "left", F.lit(True))
        return marked.drop("_hash").fillna(False, ["_oversized"])

    return mark_oversized


def split_and_count(
    df: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame | None, int]:
    """Split like :func:`split_oversized` and also return the total row count from the same scan."""
    row_count, mark = _count_groups(df, keys)
    if not mark:
        return df, None, row_count
    marked = mark(df, _group_hash(keys))
    return (
        marked.filter("NOT _oversized").drop("_oversized"),
        marked.filter("_oversized").drop("_oversized"),
        row_count,
    )


def split_oversized(
    df: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and oversized groups. The latter is None if every group fits in one task."""
    return split_and_count(df, keys)[:2]


@dataclass(frozen=True)
class GroupSizes:
    """Precomputed group sizes of a table, reusable as upper bounds for any subset of its rows."""

    keys: Sequence[ColumnOrName]
    row_count: int
    mark: _SkewMarker | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[ColumnOrName]) -> "GroupSizes":
        return cls(keys, *_count_groups(df, keys))

    def split(self, subset: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
        """Split like :func:`split_and_count` without another scan. Sizes and row count refer to the full table."""
        if not self.mark:
            return subset, None, self.row_count
        marked = self.mark(subset, _group_hash(self.keys))
        regular, oversized = (
            marked.filter(cond).drop("_oversized")
            for cond in ("NOT _oversized", "_oversized")
        )
        return regular, oversized, self.row_count


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join treating null keys as equal, as ``groupBy`` does. Key columns come from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _fits_broadcast(lookup: DataFrame) -> bool:
    row_bytes = F.lit(32 + 8 * len(lookup.columns))
    for name, dtype in lookup.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_limit(
        lookup, MAX_BROADCAST_BYTES
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, handling skewed join keys in ``df``.

    The lookup is broadcast if its estimated size is small enough. Otherwise oversized keys are
    salted and their lookup rows replicated. ``how`` must be an inner join or any type of left join.
    Estimating the size evaluates the lookup, so materialize it first if it is expensive.
    """
    if _fits_broadcast(lookup):
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    _, mark = _count_groups(df, keys)
    if not mark:
        return null_safe_join(df, lookup, keys, how)
    dtypes = dict(df.dtypes)
    key_hash = _group_hash([F.col(key).cast(dtypes[key]) for key in keys])
    return _salted_join(
        mark(df, key_hash), mark(lookup, key_hash), keys, how, F.col("_oversized")
    ).drop("_oversized")


@dataclass(frozen=True)
class _WindowAggregate:
    """An aggregate over preceding rows that can be computed from one partial aggregate per slice."""

    over: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


_LAG = _WindowAggregate(
    lambda value, window: F.lag(value).over(window),
    lambda value: F.max_by(value, "_place"),
)
_RUNNING_MAX = _WindowAggregate(
    lambda value, window: F.max(value).over(_preceding_frame(window)), F.max
)
_RUNNING_SUM = _WindowAggregate(
    lambda value, window: F.coalesce(
        F.sum(value).over(_preceding_frame(window)), F.lit(0)
    ),
    F.sum,
)


def _sort_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort globally, adding an increasing row ID (``_place``) and a bounded-size slice ID (``_slice``)."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Duplicate rows can be split at any point, so the input partition ID is a safe tiebreaker.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        num_partitions, *keys, *order_by, "_origin"
    )
    sorted_df = partitioned.drop("_origin").sortWithinPartitions(*keys, *order_by)
    # Range boundaries vary between evaluations, so materialize the row IDs before reusing them.
    materialized = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    return materialized.withColumn(
        "_slice", F.expr(f"_place div {get_max_group_rows(df)}")
    )


def _apply_sliced_window(
    slices: DataFrame,
    keys: Sequence[str],
    name: str,
    value: Column,
    aggregate: _WindowAggregate,
) -> DataFrame:
    """Evaluate the window per slice, prepending a carry-over row that aggregates the group's earlier slices."""
    carry_value = aggregate.over(
        F.col("_summary"), Window.partitionBy(*keys).orderBy("_slice")
    )
    carry_rows = (
        slices.groupBy("_slice", *keys)
        .agg(aggregate.of_slice(value).alias("_summary"))
        .select("_slice", *keys, carry_value.alias("_carried"))
    )
    value_or_carried = F.when(F.isnull("_place"), F.col("_carried")).otherwise(value)
    return (
        slices.unionByName(carry_rows, allowMissingColumns=True)
        # Set the partition count explicitly: a group compresses so well that Spark would coalesce it into one task.
        .repartition(get_shuffle_partitions(slices.sparkSession), "_slice")
        .withColumn(
            name,
            aggregate.over(
                value_or_carried, Window.partitionBy("_slice", *keys).orderBy("_place")
            ),
        )
        .filter("_place IS NOT NULL")
        .drop("_slice", "_place", "_carried")
    )


def _apply_skew_safe_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    value: Column,
    aggregate: _WindowAggregate,
    sizing_keys: Sequence[ColumnOrName] | None = None,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    regular, oversized, row_count = (
        sizes.split(df) if sizes else split_and_count(df, sizing_keys or keys)
    )
    regular = repartition_by_row_count(regular, keys, row_count)
    result = regular.withColumn(
        name, aggregate.over(value, Window.partitionBy(*keys).orderBy(*order_by))
    )
    if oversized is None:
        return result
    return result.unionByName(
        _apply_sliced_window(
            _sort_into_slices(oversized, keys, order_by), keys, name, value, aggregate
        )
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: dict[str, str],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add values from the previous row in each group. ``columns`` maps output names to source columns.

    Group sizes are computed first unless ``sizes`` is provided.
    """
    values = F.struct(*(F.col(source).alias(name) for name, source in columns.items()))
    return _apply_skew_safe_window(
        df, keys, order_by, "_previous", values, _LAG, sizes=sizes
    ).select(*df.columns, "_previous.*")


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    sizing_keys: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Add a zero-based row index within each ordered group.

    For high-cardinality keys, ``sizing_keys`` can specify a coarser grouping that is cheaper to count.
    """
    return _apply_skew_safe_window(
        df, keys, order_by, name, F.lit(1), _RUNNING_SUM, sizing_keys
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    value: Column,
) -> DataFrame:
    """Add the running sum of ``value`` over the group's preceding rows (0 for the first row)."""
    return _apply_skew_safe_window(df, keys, order_by, name, value, _RUNNING_SUM)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    value: Column,
) -> DataFrame:
    """Add the running maximum of ``value`` over the group's preceding rows (null for the first row)."""
    return _apply_skew_safe_window(df, keys, order_by, name, value, _RUNNING_MAX)
