"""Global sorting, and running aggregates over the sorted rows that avoid shuffling a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.llm.corpus import materialize
from fleetpace.session import get_shuffle_partitions


def range_sort(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort globally, adding ``place``, an id that increases with the sort order, and ``part``, the partition id.

    Partition boundaries are sampled, so the result is materialized before anything depends on them.
    """
    sorted_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )


def with_running_aggregate(
    sorted_df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over all preceding rows with the same keys, or null if none exist.

    ``sorted_df`` must come from :func:`range_sort`, and ``agg_func`` must be associative and ignore nulls. Each
    partition is scanned independently, seeded with one carry-in row per key that aggregates all preceding partitions.
    """

    def aggregate_preceding(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_func(F.col(output_col)).over(window)

    values_df = sorted_df.withColumn(output_col, value)
    partition_totals = values_df.groupBy("part", *keys).agg(
        agg_func(F.col(output_col)).alias(output_col)
    )
    carry_in_rows = partition_totals.withColumn(
        output_col, aggregate_preceding("part", *keys)
    )
    return (
        values_df.unionByName(carry_in_rows, allowMissingColumns=True)
        .repartitionById(get_shuffle_partitions(sorted_df.sparkSession), "part")
        .withColumn(output_col, aggregate_preceding("place", "part", *keys))
        .filter("place IS NOT NULL")
    )
