"""Skew-resistant exact deduplication that never shuffles a large duplicate group into a single task.

A Misra-Gries summary identifies the heavy hitters: digests that account for more than a small fraction of the rows.
These are counted exactly, and the id to keep for each is broadcast and applied map-side. Only the remaining digests
are shuffled, and the summary's guarantee bounds the size of their groups.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.llm.corpus import deduplicate_by_id, materialize, sanitize_text

DEFAULT_COUNTERS = 20_000


def text_digest() -> Column:
    """Return the SHA-256 hex digest of ``text`` after collapsing each whitespace run to a single space."""
    # Most runs are already a single space, so the pattern skips them.
    return F.sha2(
        F.regexp_replace(sanitize_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "), 256
    )


def summarize_partition(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Build the Misra-Gries summary ``(text_sha256, weight)`` of a stream of digests, one batch at a time.

    Each weight underestimates the digest's true count by at most ``rows / (counters + 1)``.
    """
    summary = pa.table(
        {"text_sha256": pa.array([], pa.string()), "weight": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_weights = pa.table(
            [batch["text_sha256"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        grouped = pa.concat_tables([summary, batch_weights]).group_by(
            "text_sha256", use_threads=False
        )
        totals = grouped.aggregate([("weight", "sum")])
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table(
            [totals["text_sha256"], weights], schema=summary.schema
        ).filter(weights > 0)
    yield from summary.to_batches()


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``(text_sha256, keep_id, group_size)`` for duplicated digests in over ``1 / (counters + 1)`` of the rows.

    There are at most ``counters`` candidates, and so at most that many heavy hitters, which bounds both broadcasts.
    """
    summaries = digests.select("text_sha256").mapInArrow(
        partial(summarize_partition, counters=counters),
        "text_sha256 string, weight bigint",
    )
    merged = materialize(
        summaries.groupBy("text_sha256").agg(F.sum("weight").alias("weight"))
    )
    # Each decrement applies to at least counters + 1 digests, so a heavy hitter retains more than
    # 1 / (counters + 1) of the remaining weight.
    candidates = merged.filter(
        F.col("weight") * (counters + 1) > F.lit(merged.agg(F.sum("weight")).first()[0])
    )
    exact_counts = (
        digests.join(F.broadcast(candidates), "text_sha256", "semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(
        exact_counts.filter(
            F.col("group_size") > max(digests.count() // (counters + 1), 1)
        )
    )


def _with_digest(docs: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return deduplicate_by_id(docs).select(
        doc_id, text_digest().alias("text_sha256"), F.struct("*").alias("row")
    )


def exact_duplicate_groups(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document.

    Texts are duplicates if they are equal after collapsing whitespace runs, and the lowest ``doc_id`` in each group is
    kept. Null and empty texts form one group, and whitespace-only texts another. Rows are deduplicated by id, rows
    with a null id are dropped, and extra columns are ignored. ``counters`` should exceed the number of shuffle
    partitions; it does not affect the result.
    """
    digests = materialize(_with_digest(docs).drop("row"))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("text_sha256")
    small_groups = digests.join(heavy_hitters, "text_sha256", "anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    groups = digests.join(heavy_hitters, "text_sha256").unionByName(small_groups)
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicate_groups`, unchanged.

    Duplicates of heavy hitters are dropped before the shuffle.
    """
    hashed_docs = _with_digest(docs)
    heavy_hitters = F.broadcast(
        find_heavy_hitters(materialize(hashed_docs.drop("row")), counters)
    )
    candidates = hashed_docs.join(heavy_hitters, "text_sha256", "left").filter(
        "keep_id IS NULL OR keep_id = doc_id"
    )
    rank = F.row_number().over(Window.partitionBy("text_sha256").orderBy("doc_id"))
    return (
        candidates.select("row", rank.alias("rank")).filter("rank = 1").select("row.*")
    )
