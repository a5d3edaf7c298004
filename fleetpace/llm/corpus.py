"""Helpers for normalizing document tables and materializing derived results."""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.session import ScratchTable, temporary_setting

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)
_LOG = logging.getLogger(__name__)


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Keep the row with the longest content for each non-null id, breaking ties deterministically.

    The initial check for null or duplicate ids reads only the id column.
    """
    invalid_ids = (
        df.groupBy(F.col(id_column).alias("id"))
        .count()
        .filter("id IS NULL OR count > 1")
    )
    if invalid_ids.isEmpty():
        return df
    _LOG.warning(
        "leaving out rows whose %s is missing or repeats that of another row", id_column
    )
    precedence = F.struct(
        F.length(sanitize_text(content_column)), F.md5(F.to_json(F.struct("*")))
    )
    packed = df.select(
        F.col(id_column).alias("id"),
        F.struct("*").alias("row"),
        precedence.alias("precedence"),
    )
    return (
        packed.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max_by("row", "precedence").alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select a non-null ``doc_id`` and ``text``, plus ``extra_columns``, from the documents deduplicated by id."""
    return deduplicate_by_id(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_columns,
    )


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    how: str,
    join_keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sort-merge join documents to their results, which grow with the corpus and so are never broadcast."""
    return docs.join(results.hint("merge"), list(join_keys), how)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``rejected``, leaving the rest unchanged."""
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    return join_doc_results(packed, rejected.select("doc_id"), "anti").select("row.*")


def materialize(df: DataFrame, table: ScratchTable | None = None) -> DataFrame:
    """Write ``df`` to shared storage so it survives executor loss, and clean up its shuffle files."""
    table = table or ScratchTable()
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(table.close)
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return table.replace(df)


def materialize_with_cleanup(
    compute: Callable[[], DataFrame], table: ScratchTable | None = None
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it materialized."""
    with ExitStack() as cleanup_stack:
        reset_token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            df = compute()
        finally:
            _CLEANUP_STACK.reset(reset_token)
        return materialize(df, table)
