"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a HyperMinHash sketch of each document in one pass, and keep one representative per distinct shingle set.
2. Apply LSH banding to the compressed registers, so that similar representatives share a bucket.
3. Within each bucket, use the collision-corrected estimate to form candidate groups of documents that may reach the
   threshold. Buckets too large to estimate at once form additional candidate groups of all their members.
4. Verify each candidate group against the full shingle sets. This is the only step that compares texts.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import sha256
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm import hyperminhash
from fleetpace.llm.arrays import (
    distinct,
    ngram_hashes,
    sizes_to_offsets,
    concat_ranges,
    raw_bytes,
    run_boundaries,
    rebatch_by_text_size,
)
from fleetpace.llm.corpus import (
    deduplicate_by_id,
    join_doc_results,
    materialize,
    materialize_with_cleanup,
    select_texts,
    drop_rejected,
)
from fleetpace.llm.linking import cluster_within_groups, tile_links
from fleetpace.llm.tokens import Tokens, tokenize_whitespace
from fleetpace.operators.graph import connected_components

_BLOCK_TEXT_BYTES = 1 << 20
_SHINGLES_PER_PRODUCT = 2048


def _tokenize(texts: pa.Array) -> Tokens:
    return tokenize_whitespace(pc.ascii_lower(texts))


def _shingle_counts(words: Tokens, size: int) -> np.ndarray:
    """Count each text's shingles, including duplicates. A text under ``size`` words has one, and a blank text none."""
    return np.maximum(words.sizes - size + 1, words.sizes > 0)


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted distinct shingle hashes of each text."""
    words = _tokenize(texts)
    hashes, starts = words.padded(words.hashes(), size - 1, 0)
    shingles = ngram_hashes(hashes, size)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts, _shingle_counts(words, size))
    ]


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_size(batches):
        shingle_sets = _shingle_sets(block["text"], size)
        columns = {
            "doc_id": block["doc_id"],
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                [
                    sha256(hashes).digest()[:16] if len(hashes) else None
                    for hashes in shingle_sets
                ],
                pa.binary(),
            ),
            "registers": pa.array(
                [
                    hyperminhash.sketch(hashes).tobytes() if len(hashes) else b""
                    for hashes in shingle_sets
                ]
            ),
        }
        yield pa.record_batch(columns)


def _shared_buckets(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return ``(group, size, first_id, doc_id)`` for LSH buckets with multiple members, deduplicated by membership."""
    band_bytes = band_width * hyperminhash.REGISTER_BYTES
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(hyperminhash.BUCKETS // band_width)
    ]
    banded = sketches.select("doc_id", F.explode(F.array(*band_keys)).alias("group"))
    buckets = banded.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("first_id"),
        F.bit_xor(F.xxhash64("doc_id")).alias("ids"),
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "first_id", "ids")
        .agg(F.min("group").alias("group"))
    )
    return join_doc_results(banded, materialize(distinct_buckets), "inner", ["group"])


def _may_be_similar(
    sketches: pa.StructArray, threshold: float, deviations: float
) -> np.ndarray:
    registers = (
        raw_bytes(sketches.field("registers"))[0]
        .view(np.uint16)
        .reshape(len(sketches), -1)
    )
    return hyperminhash.may_reach_threshold(
        registers, sketches.field("n_shingles").to_numpy(), threshold, deviations
    )


def _neighbourhoods(
    sketches: DataFrame, threshold: float, miss_rate: float, tile_size: int
) -> DataFrame:
    """Return candidate groups as ``(group, node)``, omitting the root ``group.component``. A node is in at most two."""
    buckets = materialize(
        _shared_buckets(sketches, hyperminhash.band_width(threshold, miss_rate / 2))
    )
    oversized_edges = buckets.filter(F.col("size") > tile_size).selectExpr(
        "doc_id AS node", "first_id AS component"
    )
    small_buckets = join_doc_results(
        sketches, buckets.filter(F.col("size") <= tile_size), "inner"
    )
    is_candidate = partial(
        _may_be_similar,
        threshold=threshold,
        deviations=-NormalDist().inv_cdf(miss_rate / 20),
    )
    candidate_edges = tile_links(
        small_buckets.withColumn("item", F.struct("n_shingles", "registers")),
        is_candidate,
        "group",
    )
    # Cluster the two edge sets separately, so near-duplicates in an oversized group match without scanning all of it.
    similar, oversized = (
        connected_components(edges, "node", "component")
        for edges in (candidate_edges, oversized_edges)
    )
    groups = similar.withColumn("crowd", F.lit(False)).unionByName(
        oversized.withColumn("crowd", F.lit(True))
    )
    return groups.select(F.struct("component", "crowd").alias("group"), "node")


def shared_shingles(texts: pa.Array, size: int) -> np.ndarray:
    """Return the exact number of distinct shingles shared by each pair of texts, comparing words rather than hashes."""
    words = _tokenize(texts)
    counts = _shingle_counts(words, size)
    codes, starts = words.padded(words.codes, size - 1, -1)
    ngrams = np.ascontiguousarray(
        sliding_window_view(codes, size)[concat_ranges(starts, counts)]
    )
    shingle_keys = pa.Array.from_buffers(
        pa.binary(size * codes.itemsize), len(ngrams), [None, pa.py_buffer(ngrams)]
    )
    shingle_ids = shingle_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    shingle_idx, text_idx = np.divmod(
        distinct(shingle_ids * len(texts) + np.arange(len(texts)).repeat(counts)),
        len(texts),
    )
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    is_shared = np.bincount(shingle_idx) > 1
    text_idx = text_idx[is_shared[shingle_idx]]
    column_idx = sizes_to_offsets(is_shared)[shingle_idx[is_shared[shingle_idx]]]
    intersection = np.zeros((len(texts), len(texts)), np.int64)
    boundaries = run_boundaries(column_idx // _SHINGLES_PER_PRODUCT)
    for chunk in map(slice, boundaries, boundaries[1:]):
        chunk_columns = column_idx[chunk] % _SHINGLES_PER_PRODUCT
        incidence = np.zeros((len(texts), chunk_columns[-1] + 1), np.float32)
        incidence[text_idx[chunk], chunk_columns] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, set_sizes)
    return intersection


def _are_similar(items: pa.StructArray, size: int, threshold: Fraction) -> np.ndarray:
    intersection = shared_shingles(items.field("text"), size)
    union = (
        np.add.outer(intersection.diagonal(), intersection.diagonal()) - intersection
    )
    return intersection * threshold.denominator >= union * threshold.numerator


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_size(batches):
        shingle_sets = _shingle_sets(block["text"], size)
        exploded = block.drop_columns("text").take(
            np.arange(len(shingle_sets)).repeat(list(map(len, shingle_sets)))
        )
        yield exploded.append_column(
            "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )


def _prune_candidates(members: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Prune an oversized group by the fraction of each document's shingles that occur in any other component.

    That fraction must reach the threshold ``t`` for both documents of a matching pair, and ``2t / (1 + t)`` for one.
    This avoids pairwise comparison of pages that share only a template, and of large, loosely similar clusters.
    """
    shingles = members.select("doc_id", "component", "item.text").mapInArrow(
        partial(_explode_shingles, size=size),
        "doc_id bigint, component bigint, shingle bigint",
    )
    overlap_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("contested")
    )
    flagged = join_doc_results(
        shingles, materialize(overlap_flags.filter("contested")), "left", ["shingle"]
    )
    counts = flagged.groupBy("doc_id").agg(
        F.count("*").alias("shingles"), F.count("contested").alias("contested")
    )

    def has_min_overlap(ratio: Fraction) -> Column:
        return (
            F.col("contested") * ratio.denominator
            >= F.col("shingles") * ratio.numerator
        )

    candidates = join_doc_results(
        members, counts.filter(has_min_overlap(threshold)), "inner"
    )
    return candidates.withColumn(
        "component",
        F.when(has_min_overlap(2 * threshold / (1 + threshold)), F.col("component")),
    )


def _cluster_verified_duplicates(
    candidates: DataFrame, size: int, threshold: float, block_size: int
) -> DataFrame:
    load = F.greatest(
        F.octet_length("text") / _BLOCK_TEXT_BYTES, F.lit(1 / block_size)
    ).alias("load")
    members = candidates.select("group", "doc_id", F.struct("text").alias("item"), load)
    match_args = {"size": size, "threshold": Fraction(threshold).limit_denominator()}
    return cluster_within_groups(
        members,
        partial(_are_similar, **match_args),
        partial(_prune_candidates, **match_args),
    )


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_size: int = 128,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every document.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents match if their shingle sets have a
    Jaccard similarity of at least ``threshold``; ``component_id`` is the minimum id in the connected component, and
    that document is ``kept``. There are no false positives. The false negative rate is about ``miss_rate`` at the
    threshold, and much lower for more similar pairs. ``block_size`` limits how many documents are compared at once.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null and blank texts have no shingles and
    never match. Rows are deduplicated by id, rows with a null id are dropped, and other columns are ignored.
    """
    texts = select_texts(docs)
    schema = "doc_id bigint, n_shingles bigint, set_digest binary, registers binary"
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_texts, size=shingle_words), schema)
    )
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("node"))
    )
    representatives = join_doc_results(
        sketches.drop("set_digest"), distinct_sets.selectExpr("node AS doc_id"), "semi"
    )
    memberships = materialize_with_cleanup(
        lambda: _neighbourhoods(
            materialize(representatives), threshold, miss_rate, 2 * block_size
        )
    )
    groups = memberships.selectExpr(
        "group", "explode(array(node, group.component)) AS doc_id"
    ).distinct()
    candidates = join_doc_results(texts, groups, "inner")
    clusters = materialize_with_cleanup(
        lambda: _cluster_verified_duplicates(
            candidates, shingle_words, threshold, block_size
        )
    )
    return (
        sketches.join(distinct_sets, "set_digest", "left")
        .withColumn("node", F.coalesce("node", "doc_id"))
        .join(clusters, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` marks as ``kept``, unchanged."""
    docs = deduplicate_by_id(docs)
    return drop_rejected(
        docs, near_duplicate_classes(docs, shingle_words, threshold).filter("NOT kept")
    )
