"""Deduplicate repeated runs of lines using a suffix array over line IDs, keeping the first occurrence.

Lines are trimmed before comparison. Blank lines are ignored and do not break a run. A unique line cannot be part of
a repeat, so it only terminates the preceding sequence and is excluded from the suffix array.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.llm.corpus import (
    join_doc_results,
    materialize,
    materialize_with_cleanup,
    select_texts,
)
from fleetpace.llm.ordering import with_running_aggregate
from fleetpace.llm.prefix_doubling import suffix_array


def _split_lines() -> Column:
    return F.split("text", "\n")


def line_sequences(texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, line_number, position, start, end, symbol)`` for each line that occurs more than once.

    ``position`` is the index among non-blank lines, and ``symbol`` is the line's ID. Consecutive positions form a
    sequence spanning ``[start, end)``.
    """
    trimmed = F.transform(_split_lines(), lambda line: F.trim(line, F.lit(" \t\r\f\v")))
    indexed = F.transform(
        trimmed, lambda line, index: F.struct(line.alias("text"), index.alias("number"))
    )
    non_blank = F.posexplode(F.filter(indexed, lambda line: line["text"] != "")).alias(
        "position", "line"
    )
    lines = materialize(
        texts.select("doc_id", non_blank).selectExpr(
            "doc_id",
            "line.number AS line_number",
            "position",
            "left(unhex(sha2(line.text, 256)), 16) AS digest",
        )
    )
    duplicate_digests = (
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    line_ids = materialize(
        duplicate_digests.sortWithinPartitions("digest").withColumn(
            "symbol", F.monotonically_increasing_id()
        )
    )
    sequence_window = Window.partitionBy("doc_id", "skipped")
    return materialize(
        lines.join(line_ids, "digest")
        .withColumn(
            "skipped",
            F.expr(
                "position - row_number() OVER (PARTITION BY doc_id ORDER BY position)"
            ),
        )
        .withColumns(
            {
                "start": F.min("position").over(sequence_window),
                "end": F.max("position").over(sequence_window) + 1,
            }
        )
        .select("doc_id", "line_number", "position", "start", "end", "symbol")
    )


def _flag_later_duplicates(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Flag all but the earliest suffix as ``later`` in each LCP interval sharing at least ``min_lines`` lines."""
    interval_start = F.when(F.col("lcp") < min_lines, F.col("place"))
    intervals = with_running_aggregate(
        suffixes, "interval", F.max, interval_start, ["symbol"]
    )
    intervals = materialize(
        intervals.withColumn("interval", F.coalesce(interval_start, "interval"))
    )
    location = F.struct("doc_id", "position")
    first_occurrences = materialize(
        intervals.groupBy("interval").agg(F.min(location).alias("earliest"))
    )
    return intervals.join(first_occurrences, "interval").withColumn(
        "later", location != F.col("earliest")
    )


def _plan_deletions(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return each document's maximal duplicate ``runs`` and their ``deleted`` line numbers."""
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    last_duplicate_start = F.max(F.when(F.col("later"), F.col("position"))).over(
        doc_window
    )
    run = F.struct(
        F.min("line_number").alias("start"), (F.max("line_number") + 1).alias("end")
    )
    return (
        _flag_later_duplicates(suffixes, min_lines)
        .withColumn("covered", F.col("position") < last_duplicate_start + min_lines)
        .filter("covered")
        .withColumn("kept_before", F.col("position") - F.row_number().over(doc_window))
        .groupBy("doc_id", "kept_before")
        .agg(run.alias("run"), F.collect_list("line_number").alias("numbers"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("run")).alias("runs"),
            F.flatten(F.collect_list("numbers")).alias("deleted"),
        )
    )


def remove_repeated_line_runs(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove duplicate runs of lines and return ``(doc_id, n_lines, n_deleted, runs, text)`` for each document.

    A line is removed if it belongs to a run of at least ``min_lines`` lines that also starts in a document with a
    smaller ID, or earlier in the same document. Runs are detected on the original input, may overlap and never span
    documents. ``runs`` lists the maximal deleted ``(start, end)`` ranges as zero-based line numbers. Blank lines are
    preserved, even inside those ranges.

    A null or empty text has zero lines and is returned as an empty string. Rows are deduplicated by ``doc_id``, rows
    with a null ID are dropped, and other columns are ignored.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    texts = select_texts(docs)
    deletions = materialize_with_cleanup(
        lambda: _plan_deletions(suffix_array(line_sequences(texts)), min_lines)
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), deleted), number -> lines[number])"
    return (
        join_doc_results(texts, deletions, "left")
        # Without the explode, Spark would inline the split into a downstream text filter and re-evaluate it per line.
        .withColumn("lines", F.explode(F.array(_split_lines())))
        .withColumn("deleted", F.coalesce("deleted", F.array()))
        .selectExpr(
            "doc_id",
            "bigint(if(text = '', 0, size(lines))) AS n_lines",
            "bigint(size(deleted)) AS n_deleted",
            "coalesce(runs, array()) AS runs",
            f"array_join({retained_lines_expr}, '\\n') AS text",
        )
    )
