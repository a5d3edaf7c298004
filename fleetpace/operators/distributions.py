"""Exact quantiles, box plot summaries, histograms and rankings per group, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.functions import ColumnOrName
from fleetpace.operators.skew import (
    join_lookup,
    null_safe_join,
    split_oversized,
    with_preceding_sum,
)
from fleetpace.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_FACTOR = 1.5

# This accuracy limits the sketch's relative rank error to 1/10,000. The bracket margin is ten times that.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 0.001


def _aggregate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Column,
    names: Sequence[str],
    also: Sequence[Column] = (),
) -> DataFrame:
    summary = df.groupBy(*keys).agg(
        F.count("*").alias("n"), *also, quantiles.alias("_quantiles")
    )
    return summary.withColumns(
        {name: F.col("_quantiles")[i] for i, name in enumerate(names)}
    ).drop("_quantiles")


def _quantile_brackets(value_col: str, probabilities: Sequence[float]) -> Column:
    """Build an aggregate of guaranteed lower and upper bounds per quantile; null (unbounded) for small groups."""
    bounds = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    return F.when(
        F.count("*") >= _SKETCH_ACCURACY,
        F.percentile_approx(value_col, bounds, _SKETCH_ACCURACY),
    )


def _quantile_by_rank(bracket_index: int, probability: float) -> Column:
    """Build an aggregate that interpolates a quantile from distinct values and their preceding row count ``_below``."""
    target_rank = (F.col("n") - 1) * probability
    lower, upper = (
        F.max(
            F.when(
                (F.col("_bracket") == bracket_index) & (F.col("_below") <= rank),
                F.col("_value"),
            )
        )
        for rank in (F.floor(target_rank), F.ceil(target_rank))
    )
    return lower + (upper - lower) * F.max(target_rank - F.floor(target_rank))


def _bracketed_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    also: Sequence[Column],
) -> DataFrame:
    """Compute exact quantiles without sorting or shuffling the full input.

    Clamping values to a bracket's bounds leaves the quantile inside it unchanged. The clamped values are
    pre-aggregated into two counts before the shuffle, so only the few values inside the bracket need sorting.
    """
    brackets = _quantile_brackets(value_col, list(probabilities.values())).alias(
        "_ends"
    )
    group_stats = materialize(
        df.groupBy(*keys).agg(F.count("*").alias("n"), *also, brackets)
    )
    bounds = F.col("_ends")
    clamped = F.array(
        *(
            F.least(F.greatest(value_col, bounds[2 * i]), bounds[2 * i + 1])
            for i in range(len(probabilities))
        )
    )
    counts = materialize(
        join_lookup(df, group_stats.select(*keys, "n", "_ends"), keys)
        .select(*keys, "n", F.posexplode(clamped).alias("_bracket", "_value"))
        .groupBy(*keys, "n", "_bracket", "_value")
        .count()
    )
    ranked = with_preceding_sum(
        counts, [*keys, "_bracket"], ["_value"], "_below", F.col("count")
    )
    quantiles = [
        _quantile_by_rank(i, p).alias(name)
        for i, (name, p) in enumerate(probabilities.items())
    ]
    return null_safe_join(
        group_stats.drop("_ends"), ranked.groupBy(*keys).agg(*quantiles), keys
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n``, the aggregates in ``also`` and the named quantiles of a non-null ``value_col`` per group.

    Quantiles interpolate linearly at the zero-based rank ``(n - 1) * probability``. Spark's ``percentile``
    holds a group in memory, so it is used only for groups that are known to fit.
    """
    regular, oversized = split_oversized(df, keys)
    result = _aggregate_quantiles(
        regular,
        keys,
        F.percentile(value_col, list(probabilities.values())),
        list(probabilities),
        also,
    )
    if oversized is None:
        return result
    return result.unionByName(
        _bracketed_quantiles(oversized, keys, value_col, probabilities, also)
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in one pass with mergeable sketches, to within ``rank_error * n`` ranks."""
    estimates = F.percentile_approx(
        value_col, list(probabilities.values()), int(1 / rank_error)
    )
    return _aggregate_quantiles(df, keys, estimates, list(probabilities))


def _with_fences(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float | None = None
) -> DataFrame:
    if rank_error is None:
        quartiles = exact_quantiles(df, keys, value_col, QUARTILES)
    else:
        quartiles = approximate_quantiles(df, keys, value_col, QUARTILES, rank_error)
    margin = WHISKER_IQR_FACTOR * (F.col("q3") - F.col("q1"))
    fences = quartiles.withColumns(
        {"fence_lo": F.col("q1") - margin, "fence_hi": F.col("q3") + margin}
    )
    return join_lookup(df, materialize(fences), keys)


def box_plot_summary(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float | None = None
) -> DataFrame:
    """Compute box plot statistics of a finite ``value_col``. Set ``rank_error`` to use approximate quartiles.

    A whisker ends at the farthest value within 1.5 * IQR of the box, but never inside the box.
    """
    too_low = F.col(value_col) < F.col("fence_lo")
    too_high = F.col(value_col) > F.col("fence_hi")
    return (
        _with_fences(df, keys, value_col, rank_error)
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            F.min(F.least(F.when(~too_low, F.col(value_col)), "q1")).alias(
                "whisker_lo"
            ),
            F.max(F.greatest(F.when(~too_high, F.col(value_col)), "q3")).alias(
                "whisker_hi"
            ),
            F.count_if(too_low | too_high).alias("n_outliers"),
        )
    )


def box_plot_outliers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the rows outside their group's whiskers, with the ``side`` and the ``fence`` they exceed."""
    too_low = F.col(value_col) < F.col("fence_lo")
    too_high = F.col(value_col) > F.col("fence_hi")
    side = F.when(too_low, "low").otherwise("high")
    fence = F.when(too_low, F.col("fence_lo")).otherwise(F.col("fence_hi"))
    outliers = _with_fences(df, keys, value_col).filter(too_low | too_high)
    return outliers.select(*df.columns, side.alias("side"), fence.alias("fence"))


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram of a finite ``value_col`` over each group's range, including empty bins.

    Each bin includes its lower edge; the last also includes its upper edge. A constant group's range is padded
    by 0.5 on each side. Values are compared with the reported edges, so counts and edges always agree.
    """
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    ranges = df.groupBy(*keys).agg(
        (min_value - margin).alias("lo"), (max_value + margin).alias("hi")
    )
    edges = F.expr(
        f"array_append(transform(sequence(0, {bins - 1}), i -> lo + i * ((hi - lo) / {bins})), hi)"
    )
    with_edges = join_lookup(
        df, materialize(ranges.select(*keys, edges.alias("edges"))), keys
    )

    counts_from_edge = [
        F.count_if(F.col(value_col) >= F.col("edges")[i]) for i in range(1, bins)
    ]
    return (
        with_edges.groupBy(*keys, "edges")
        .agg(F.array(F.count("*"), *counts_from_edge, F.lit(0)).alias("from_edge"))
        .withColumn("bin_no", F.explode(F.expr(f"sequence(0, {bins - 1})")))
        .selectExpr(
            *keys,
            "bin_no",
            "edges[bin_no] AS bin_lo",
            "edges[bin_no + 1] AS bin_hi",
            "from_edge[bin_no] - from_edge[bin_no + 1] AS n",
        )
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
