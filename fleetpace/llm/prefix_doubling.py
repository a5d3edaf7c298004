"""Distributed suffix array construction over many symbol sequences, using prefix doubling.

Each row is one suffix: the ``symbol`` at a ``position`` of a document, within a sequence that spans the positions
``[start, end)``. Round ``k`` assigns each suffix a *rank* that orders it by its first ``2 ** k`` symbols. The next
rank comes from sorting the distinct pairs of its own rank and that of the suffix ``2 ** k`` positions later. A
sequence is finished once its ranks cover its full length or are all unique. A suffix's list of ranks, stored in
``names``, then serves as its global sort key, and also bounds the longest common prefix (LCP) of any two suffixes.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.llm.corpus import materialize
from fleetpace.llm.ordering import range_sort, with_running_aggregate


def _double_prefix_ranks(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Append the rank of each suffix's first ``2 * prefix_len`` symbols, for unfinished sequences only."""
    sequence_window = Window.partitionBy("doc_id", "start").orderBy("position")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pairs = (
        suffixes.filter(F.col("end") - F.col("start") > prefix_len)
        .withColumn("own", F.coalesce(F.element_at("names", -1), F.lit(-1)))
        .withColumn(
            "next",
            F.coalesce(F.lead("own", prefix_len).over(sequence_window), F.lit(-1)),
        )
        .withColumn("tied", F.max("tied").over(unbounded_window))
        .filter("tied")
        .drop("tied")
    )
    # Sort only distinct pairs to avoid skew: even a prefix shared by a third of all suffixes is a single row here.
    sorted_pairs = (
        pairs.groupBy("own", "next")
        .agg((F.count("*") > 1).alias("tied"))
        .orderBy("own", "next")
    )
    ranked = pairs.join(
        sorted_pairs.withColumn("name", F.monotonically_increasing_id()),
        ["own", "next"],
    )
    return materialize(
        ranked.withColumn("names", F.array_append("names", F.col("name"))).select(
            *suffixes.columns
        )
    )


def _with_prefix_ranks(symbols: DataFrame) -> DataFrame:
    rounds = [symbols.withColumns({"names": F.array("symbol"), "tied": F.lit(True)})]
    prefix_len = 1
    while (
        not rounds[-1]
        .filter(F.col("tied") & (F.col("end") - F.col("start") > prefix_len))
        .isEmpty()
    ):
        rounds.append(_double_prefix_ranks(rounds[-1], prefix_len))
        prefix_len *= 2
    # Each round extends the previous round's rank list, so max() selects the latest one.
    return (
        reduce(DataFrame.unionByName, rounds)
        .groupBy(*symbols.columns)
        .agg(F.max("names").alias("names"))
    )


def _with_lcp_bounds(suffixes: DataFrame) -> DataFrame:
    """Sort the suffixes and add each one's predecessor (``neighbour``) and the LCP bounds implied by their ranks."""
    sorted_suffixes = range_sort(suffixes, "symbol", "names", "doc_id", "position")
    suffix = F.struct("place", "doc_id", "position", "end", "names")
    n_equal_ranks = (
        "size(filter(zip_with(names, neighbour.names, (a, b) -> a = b), same -> same))"
    )
    return (
        with_running_aggregate(sorted_suffixes, "neighbour", F.max, suffix, ["symbol"])
        .withColumn(
            "too_long",
            F.expr(f"if(neighbour IS NULL, 1L, shiftleft(1L, {n_equal_ranks}))"),
        )
        .withColumn(
            "shorter",
            F.expr("least(end - position, neighbour.end - neighbour.position)"),
        )
        .withColumn("at_least", F.expr("int(least(too_long div 2, shorter))"))
        .withColumn("at_most", F.expr("int(least(too_long - 1, shorter))"))
        .withColumn(
            "neighbour",
            F.expr("struct(neighbour.doc_id, neighbour.position - position AS shift)"),
        )
        .drop("names", "too_long", "shorter")
    )


def _find_first_mismatches(
    unresolved_pairs: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Find the first position within each suffix's LCP bounds at which it ``differs`` from its predecessor."""

    def alias_symbols(id_col: str, position_col: str, symbol_col: str) -> DataFrame:
        return symbols.select("doc_id", "position", "symbol").toDF(
            id_col, position_col, symbol_col
        )

    return (
        unresolved_pairs.withColumn(
            "here",
            F.explode(F.expr("sequence(position + at_least, position + at_most - 1)")),
        )
        .selectExpr(
            "doc_id",
            "position",
            "here",
            "neighbour.doc_id AS other_id",
            "here + neighbour.shift AS there",
        )
        .join(alias_symbols("doc_id", "here", "own"), ["doc_id", "here"])
        .join(alias_symbols("other_id", "there", "other"), ["other_id", "there"])
        .filter("own != other")
        .groupBy("doc_id", "position")
        .agg(F.min("here").alias("differs"))
    )


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Add each suffix's ``part`` and ``place`` in the sort order, and its ``lcp`` with the preceding suffix.

    Ties between equal suffixes are broken arbitrarily but deterministically. When a suffix and its predecessor
    continue the match at the previous position, the LCP is derived from that match. Only the remaining pairs are
    compared symbol by symbol, and only within their LCP bounds.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    previous_match = F.lag(F.struct("start", "neighbour")).over(doc_window)
    continues_match = (previous_match == F.struct("start", "neighbour")) & (
        F.lag("at_least").over(doc_window) > 1
    )
    pairs = materialize(
        _with_lcp_bounds(_with_prefix_ranks(symbols)).withColumn(
            "continues", continues_match.eqNullSafe(True)
        )
    )
    mismatches = _find_first_mismatches(
        pairs.filter("NOT continues AND at_least < at_most"), symbols
    )
    match_end = F.when(
        ~F.col("continues"), F.coalesce("differs", F.col("position") + F.col("at_most"))
    )
    lcp = F.last(match_end, ignorenulls=True).over(doc_window) - F.col("position")
    joined = pairs.join(mismatches, ["doc_id", "position"], "left")
    return materialize(
        joined.select(*symbols.columns, "part", "place", lcp.alias("lcp"))
    )
