"""Exact substring deduplication: remove all but the first occurrence of long byte strings, using sharded suffix arrays.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer, the smallest hash among its
short substrings, so equal windows have equal anchors regardless of position. Consecutive windows with the same anchor
form a *chunk*. Partitioning chunks by anchor therefore co-locates all occurrences of a window in one suffix array.

1. Count the anchors. A chunk whose anchor occurs once contains no duplicates, so its bytes are not shuffled.
2. Range-partition and sort the remaining chunks by anchor and position, then split them into shards of bounded size.
3. In a shard's suffix array, equal windows are adjacent and share a long common prefix. Remove all but the first.
   A chunk that shares its anchor only with its own exact copies has no such neighbours and skips the suffix sort.
4. An anchor on a shard boundary may span several shards, as frequent anchors do. Deduplicate the first occurrences of
   its windows across those shards.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.llm.arrays import (
    byte_slices,
    uint64_windows,
    ngram_hashes,
    chunk_by_size,
    concat_ranges,
    raw_bytes,
    run_boundaries,
    splitmix64,
    rebatch_by_text_size,
)
from fleetpace.llm.corpus import (
    join_doc_results,
    materialize,
    materialize_with_cleanup,
    select_texts,
)
from fleetpace.llm.induced_sort import permuted_lcp, suffix_array
from fleetpace.session import get_shuffle_partitions

_WINDOWS_PER_SECTION = 1 << 16
_WINDOWS_PER_CHUNK = 1 << 8
_SEPARATOR = 0xFF


class _Chunks(NamedTuple):
    """The chunks in a batch of sections. ``number`` identifies a chunk within its document."""

    row: np.ndarray
    number: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def _split_into_sections(contents: DataFrame, length: int) -> DataFrame:
    """Split long texts so that each window falls in exactly one section. ``base`` is the section's byte offset."""
    base_offsets = F.sequence(
        F.lit(0), F.length("content") - length, F.lit(_WINDOWS_PER_SECTION)
    )
    exploded = contents.filter(F.length("content") >= length).withColumn(
        "base", F.explode(base_offsets)
    )
    section = F.substring(
        "content", F.col("base") + 1, _WINDOWS_PER_SECTION + length - 1
    )
    return exploded.select("doc_id", "base", section.alias("text"))


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum of every ``width`` consecutive hashes, comparing the upper 32 bits."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.uint32)


def _split_into_chunks(batch: pa.RecordBatch, length: int) -> _Chunks:
    data, offsets = raw_bytes(batch["text"])
    num_words = max(length // 24, 1)
    hashes = ngram_hashes(splitmix64(uint64_windows(data)[:-8]), num_words, stride=8)
    minimizers = _find_minimizers(hashes, length - 8 * num_words + 1)
    within_text = np.ones(len(minimizers), bool)
    within_text[
        concat_ranges(offsets[1:-1] - length + 1, np.full(len(batch) - 1, length - 1))
    ] = False

    boundaries = run_boundaries(minimizers, within_text)
    valid = within_text[boundaries[:-1]]
    run_starts = boundaries[:-1][valid]
    run_ends = boundaries[1:][valid]
    row = np.searchsorted(offsets, run_starts, "right") - 1
    # Rehash to avoid skew: repetitive text has few distinct hashes, so its minima are large and cluster in a few ranges.
    start = run_starts - offsets[row]
    anchor = splitmix64(hashes[minimizers[run_starts]]).view(np.int64)

    # Merge consecutive runs with the same anchor, or periodic text would produce one chunk per period.
    chunk_bounds = run_boundaries(row, anchor, start // _WINDOWS_PER_CHUNK)
    first = chunk_bounds[:-1]
    last = chunk_bounds[1:] - 1
    row = row[first]
    chunk_ids = (
        batch["base"].to_numpy()[row] + np.arange(len(row)) - np.searchsorted(row, row)
    )
    return _Chunks(
        row,
        chunk_ids,
        start[first],
        run_ends[last] - run_starts[first] + length - 1,
        anchor[first],
        np.diff(chunk_bounds),
    )


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _WINDOWS_PER_SECTION):
        chunks = _split_into_chunks(batch, length)
        columns = [
            chunks.anchor,
            chunks.occurrences,
            batch["doc_id"].take(chunks.row),
            chunks.number,
        ]
        yield pa.record_batch(columns, ["anchor", "occurrences", "doc_id", "number"])


def _build_unique_chunk_masks(sections: DataFrame, length: int) -> DataFrame:
    """Build 64-bit masks for each section that mark the chunks whose anchor occurs only once in the corpus."""
    anchors = sections.mapInArrow(
        partial(_emit_anchors, length=length),
        "anchor bigint, occurrences bigint, doc_id bigint, number bigint",
    )
    return (
        anchors.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            F.min("doc_id").alias("doc_id"),
            F.min("number").alias("number"),
        )
        .filter("total = 1")
        .groupBy("doc_id", F.expr("int(number - number % 64)").alias("first"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bits"))
        .groupBy(
            "doc_id",
            (F.col("first") - F.col("first") % _WINDOWS_PER_SECTION).alias("base"),
        )
        .agg(F.collect_list(F.struct("first", "bits")).alias("unique"))
    )


def _emit_shared_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _WINDOWS_PER_SECTION):
        chunks = _split_into_chunks(batch, length)
        masks = batch["unique"].flatten()
        mask_rows = np.repeat(
            np.arange(len(batch)), batch["unique"].value_lengths().fill_null(0)
        )
        mask_starts = (
            np.searchsorted(chunks.row, mask_rows)
            + masks.field("first").to_numpy() % _WINDOWS_PER_SECTION
        )
        set_bits = np.flatnonzero(
            np.unpackbits(
                masks.field("bits").to_numpy().view(np.uint8), bitorder="little"
            )
        )
        shared = np.delete(
            np.arange(len(chunks.row)), mask_starts[set_bits // 64] + set_bits % 64
        )

        data, offsets = raw_bytes(batch["text"])
        row = chunks.row[shared]
        start = chunks.start[shared]
        text = byte_slices(data, offsets[row] + start, chunks.size[shared])
        columns = [
            chunks.anchor[shared],
            batch["doc_id"].take(row),
            batch["base"].to_numpy()[row] + start,
            text,
        ]
        is_periodic = chunks.occurrences[shared] > 1
        yield pa.record_batch(
            [*columns, is_periodic], ["anchor", "doc_id", "start", "text", "periodic"]
        )


def _find_first_occurrences(
    data: np.ndarray, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Return the offset of the first occurrence of each distinct window in a shard."""
    suffixes = suffix_array(data)
    group_ids = np.cumsum(permuted_lcp(data, suffixes)[suffixes] < length)
    window_mask = is_window[suffixes]
    return np.sort(
        np.minimum.reduceat(
            suffixes[window_mask], run_boundaries(group_ids[window_mask])[:-1]
        )
    )


def _search_shard(shard: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the shard's duplicate spans (null ``text``) and the windows to check across shards (with ``text``)."""
    anchor, doc_id, start = (
        shard[name].to_numpy() for name in ("anchor", "doc_id", "start")
    )

    def build_spans(
        rows: np.ndarray,
        offset: np.ndarray | int,
        sizes: np.ndarray,
        text: pa.Array | None = None,
    ):
        columns = [doc_id[rows], start[rows] + offset, start[rows] + offset + sizes]
        return pa.record_batch(
            [*columns, text or pa.nulls(len(rows), pa.binary())],
            ["doc_id", "start", "end", "text"],
        )

    # Identical chunks have the same suffixes, so only the first occurrence goes into the suffix array.
    encoded = shard["text"].dictionary_encode()
    _, distinct_rows = np.unique(encoded.indices.to_numpy(), return_index=True)
    duplicate_rows = np.delete(np.arange(len(shard)), distinct_rows)
    yield build_spans(
        duplicate_rows, 0, pc.binary_length(shard["text"]).to_numpy()[duplicate_rows]
    )

    # A window can repeat only where its anchor does: in another distinct chunk, in the same chunk, or in another shard.
    boundary_anchors = anchor[[0, -1]]
    anchor_counts = np.diff(run_boundaries(anchor[distinct_rows]))
    is_periodic = shard["periodic"].to_numpy(zero_copy_only=False)[distinct_rows]
    is_candidate = (
        np.repeat(anchor_counts > 1, anchor_counts)
        | is_periodic
        | np.isin(anchor[distinct_rows], boundary_anchors)
    )
    distinct_rows = distinct_rows[is_candidate]

    data, offsets = raw_bytes(encoded.dictionary.filter(is_candidate))
    data = np.insert(data, offsets[1:], _SEPARATOR)
    chunk_starts = offsets[:-1] + np.arange(len(distinct_rows))
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[concat_ranges(chunk_starts, np.diff(offsets) - length + 1)] = True
    first_offsets = _find_first_occurrences(data, is_duplicate, length)
    is_duplicate[first_offsets] = False

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    chunk_idx = np.searchsorted(chunk_starts, run_starts, "right") - 1
    yield build_spans(
        distinct_rows[chunk_idx],
        run_starts - chunk_starts[chunk_idx],
        run_ends - run_starts + length - 1,
    )

    chunk_idx = np.searchsorted(chunk_starts, first_offsets, "right") - 1
    on_boundary = np.isin(anchor[distinct_rows], boundary_anchors)[chunk_idx]
    chunk_idx = chunk_idx[on_boundary]
    first_offsets = first_offsets[on_boundary]
    sizes = np.full(on_boundary.sum(), length)
    for part in chunk_by_size(sizes, 1 << 20):
        text = byte_slices(data, first_offsets[part], sizes[part])
        yield build_spans(
            distinct_rows[chunk_idx[part]],
            first_offsets[part] - chunk_starts[chunk_idx[part]],
            sizes[part],
            text,
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    quarter_shards = rebatch_by_text_size(batches, shard_bytes // 4 + 1)
    while shard_batches := list(islice(quarter_shards, 4)):
        yield from _search_shard(pa.concat_batches(shard_batches), length)


def _find_duplicate_spans(
    contents: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return ``(doc_id, start, end)`` spans that together cover exactly the windows with an earlier occurrence."""
    sections = _split_into_sections(contents, length)
    chunks = join_doc_results(
        sections,
        materialize(_build_unique_chunk_masks(sections, length)),
        "left",
        ["doc_id", "base"],
    ).mapInArrow(
        partial(_emit_shared_chunks, length=length),
        "anchor bigint, doc_id bigint, start bigint, text binary, periodic boolean",
    )
    sort_keys = ["anchor", "doc_id", "start"]
    shards = materialize(chunks).repartitionByRange(
        get_shuffle_partitions(contents.sparkSession), *sort_keys
    )
    search = partial(_search_shards, length=length, shard_bytes=shard_bytes)
    shard_spans = materialize(
        shards.sortWithinPartitions(*sort_keys).mapInArrow(
            search, "doc_id bigint, start bigint, end bigint, text binary"
        )
    )
    # Each shard emits a window at most once, however many times the window occurs in it.
    rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("text"), "text").orderBy("doc_id", "start")
    )
    cross_shard_duplicates = (
        shard_spans.filter("text IS NOT NULL")
        .withColumn("rank", rank)
        .filter("rank > 1")
        .drop("rank")
    )
    return (
        shard_spans.filter("text IS NULL")
        .unionByName(cross_shard_duplicates)
        .drop("text")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            F.when(
                F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
            ),
        )
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 21
) -> DataFrame:
    """Remove long duplicate substrings from each document and return ``(doc_id, n_bytes, spans, kept, text)``.

    A byte is removed if it is part of a sequence of ``min_bytes`` UTF-8 bytes that also occurs in a document with a
    smaller id, or starts earlier in the same document. Duplicates are detected on the original input, may overlap and
    never cross document boundaries. ``spans`` lists the maximal removed ``(start, end)`` ranges, ``kept`` holds the
    remaining bytes, and ``text`` decodes them with U+FFFD for any partially removed character. Nothing is removed from
    null, empty or short texts. Rows are deduplicated by id, rows with a null id are dropped, and other columns are
    ignored.

    A task needs up to 100 times ``shard_bytes`` of memory. The shard size does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    contents = select_texts(docs).select(
        "doc_id", F.col("text").cast("binary").alias("content")
    )
    duplicate_spans = materialize_with_cleanup(
        lambda: _merge_spans(_find_duplicate_spans(contents, min_bytes, shard_bytes))
    )
    return (
        join_doc_results(contents, duplicate_spans, "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn("kept", _remove_spans(F.col("content"), F.col("spans")))
        .selectExpr("doc_id", "bigint(length(content)) AS n_bytes", "spans", "kept")
        .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    )
