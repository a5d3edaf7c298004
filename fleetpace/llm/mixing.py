"""Mix sources to target weights with exact word counts, using only DataFrame operations.

Each source gets a word budget, which is filled with whole epochs first. For the remainder, its documents are
ordered by a seeded hash using a distributed range sort, and a prefix sum of their sizes determines the cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    deduplicate_by_id,
    join_doc_results,
    materialize,
    select_texts,
)
from fleetpace.llm.ordering import range_sort, with_running_aggregate
from fleetpace.operators.skew import (
    join_lookup,
    null_safe_join,
    with_row_index,
    with_preceding_sum,
)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to the sources sorted by code point, nulls last."""
    sources = deduplicate_by_id(docs).select("source").distinct()
    indexed = with_row_index(
        materialize(sources), [], [F.isnull("source"), "source"], "number"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return indexed.select(
        "source", weights[F.col("number") % len(cycle)].alias("weight")
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return ``(source, source_size, target)``, allocating ``share`` of all words by weight, capped at ``max_epochs``.

    This is water-filling: redistributing the shortfall of capped sources converges to a single level of words per
    unit of weight. Sources reach their caps in order of cap per weight, and assuming any prefix of that order is capped
    gives a lower bound on the true level. The true level is the maximum of these bounds, so no iteration is needed.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = (
        weights.filter(F.nanvl("weight", F.lit(0.0)) > 0)
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize(
        null_safe_join(totals, valid_weights, ["source"], "left").fillna({"weight": 0})
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    cap = F.col("source_size") * max_epochs
    order_by = [cap / F.col("weight"), "source"]
    prefix_sums = with_preceding_sum(
        sources.filter("weight > 0"), [], order_by, "capped_words", cap
    )
    prefix_sums = with_preceding_sum(
        prefix_sums, [], order_by, "capped_weight", F.col("weight")
    )
    levels = F.try_divide(
        F.lit(total_words) * float(share) - F.col("capped_words"),
        F.lit(total_weight) - F.col("capped_weight"),
    )
    level = prefix_sums.agg(F.max(levels)).first()[0] or 0.0
    return sources.select(
        "source", "source_size", F.least(cap, F.col("weight") * level).alias("target")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, source)``: how many words to sample from each document.

    ``weights`` has ``source`` and ``weight`` columns; a source without a positive weight is not sampled. The words
    sampled from a source sum to its rounded ``target``, and sampling is deterministic for a given ``seed``. Null is
    treated as a regular source, and a null or empty text has size 0. Rows are deduplicated by id, rows with a null id
    are dropped, and other columns are ignored.
    """
    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint").alias("size")
    sort_key = F.xxhash64(F.lit(seed), "doc_id").alias("lot")
    sizes = materialize(
        select_texts(docs, "source").select("doc_id", "source", size, sort_key)
    )
    sorted_docs = with_running_aggregate(
        range_sort(sizes, "source", "lot", "doc_id"),
        "ahead",
        F.sum,
        F.col("size"),
        ["source"],
    )
    return (
        join_lookup(
            sorted_docs, source_targets(sizes, weights, share, max_epochs), ["source"]
        )
        .withColumn("budget", F.round("target").cast("bigint"))
        .withColumn("epochs", F.expr("budget div greatest(source_size, 1)"))
        .withColumn(
            "left_over",
            F.expr("greatest(budget - epochs * source_size - coalesce(ahead, 0), 0)"),
        )
        .withColumn("taken", F.expr("epochs * size + least(left_over, size)"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate ``text`` to its first ``n_words`` words, keeping the whitespace that follows them."""
    remainder = F.element_at(
        F.split(
            F.concat(F.lit(" "), text),
            F.lit(WHITESPACE_PATTERN),
            (n_words + 2).cast("int"),
        ),
        -1,
    )
    return F.left(text, F.length(text) - F.length(remainder))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, with one row per document and zero-based ``epoch`` that samples it.

    At most one row per source has its text truncated, and ``n_chars`` is updated to match if that column exists.
    Documents without words are excluded. An existing ``epoch`` column is replaced, and all others pass through.
    """
    docs = deduplicate_by_id(docs)
    plan = (
        plan_mix(docs, weights, share, max_epochs, seed)
        .filter("taken > 0")
        .select("doc_id", "size", "taken")
    )
    epoch_rows = (
        join_doc_results(
            docs.select("doc_id", F.struct("*").alias("row")), plan, "inner"
        )
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0, int((taken - 1) div size))"))
        )
        .withColumn("words", F.expr("taken - epoch * size"))
    )
    truncated_text = _truncate_to_words(F.col("row.text"), F.col("words"))
    truncated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    mixed = epoch_rows.select(
        F.when(F.col("words") < F.col("size"), truncated_row)
        .otherwise(F.col("row"))
        .alias("row"),
        "epoch",
    )
    return mixed.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() != "epoch"
        ),
        "epoch"
    )
