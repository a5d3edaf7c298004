"""Detect benchmark items in training documents, allowing for word substitutions, insertions and deletions.

Items are indexed by CGK keys. A sliding window of each item size starts at every word of a document. Key collisions
with the index produce candidate items, which are verified by exact edit distance against the surrounding words. The
search runs map-side, so only the matches are shuffled.

A window within ``e`` edits of an item retains all but at most ``2e`` of its bigrams. Windows with fewer benchmark
bigrams are not embedded. This prefilter skips most of a corpus without reducing recall.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.arrays import (
    distinct,
    ngram_hashes,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    rebatch_by_text_size,
)
from fleetpace.llm.cgk import EditHasher, calibrate_hasher
from fleetpace.llm.corpus import (
    deduplicate_by_id,
    materialize,
    select_texts,
    sanitize_text,
)
from fleetpace.llm.tokens import tokenize_alphanumeric
from fleetpace.session import ScratchTable

# Item lengths are rounded down to one of these sizes. Longer items are indexed in parts; by the pigeonhole principle,
# at least one part has no more than its share of the edits.
_WINDOW_SIZES = np.array([1, 2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 25, 32, 40, 50, 64])
_MAX_MATCHES_PER_BATCH = 1 << 20
_LEAKS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "item_id", "edits", "end_word"), pa.int64())
)


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span.

    Uses the bit-parallel algorithm of Myers (1999), with bit vectors as long as the pattern.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


@dataclass(frozen=True)
class _KeyTable:
    """Sorted LSH keys of all item parts with the same window size."""

    size: int
    edits: int
    flag: int
    hasher: EditHasher
    keys: np.ndarray
    parts: np.ndarray

    def collisions(
        self, word_hashes: np.ndarray, bigram_flags: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield ``(start offsets, part index)`` for each group of identical windows that shares a key with a part."""
        cumulative_hits = sizes_to_offsets(bigram_flags & self.flag > 0)
        num_bigrams = self.size - 1
        starts = np.flatnonzero(
            cumulative_hits[num_bigrams:]
            - cumulative_hits[: len(cumulative_hits) - num_bigrams]
            >= num_bigrams - 2 * self.edits
        )
        starts = starts[word_hashes[starts] != 0]
        for offset in range(0, len(starts), self.hasher.windows_at_once):
            batch_starts = starts[offset : offset + self.hasher.windows_at_once]
            windows = sliding_window_view(word_hashes, self.size)[batch_starts].astype(
                np.uint32
            )
            _, unique_indices, inverse = np.unique(
                windows.view(f"V{4 * self.size}").ravel(), True, True
            )
            keys = self.hasher.keys(windows[unique_indices])
            lower_bounds = self.keys.searchsorted(keys)
            counts = self.keys.searchsorted(keys, "right") - lower_bounds
            for row_slice in chunk_by_size(counts.sum(axis=1), _MAX_MATCHES_PER_BATCH):
                window_indices = np.arange(len(keys))[row_slice].repeat(
                    counts[row_slice].sum(axis=1)
                )
                part_indices = self.parts[
                    concat_ranges(
                        lower_bounds[row_slice].ravel(), counts[row_slice].ravel()
                    )
                ]
                for packed_pair in distinct(
                    window_indices << 32 | part_indices
                ).tolist():
                    yield batch_starts[
                        inverse == packed_pair >> 32
                    ], packed_pair & 0xFFFFFFFF


class BenchmarkIndex:
    """Word hashes and LSH key tables for one block of benchmark items."""

    def __init__(
        self, items: pa.Table, max_edit_share: float, recall: float, seed: int
    ):
        if not 0 < recall < 1 or not 0 <= max_edit_share < 1:
            raise ValueError("recall and max_edit_share must be shares below 1")
        tokens = tokenize_alphanumeric(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.words = tokens.hashes()
        self.offsets = tokens.offsets
        self.max_edits = (tokens.sizes * max_edit_share + 1e-9).astype(np.int64)

        part_counts = -(-tokens.sizes // _WINDOW_SIZES[-1])
        self.part_item = np.arange(len(part_counts)).repeat(part_counts)
        part_lengths = tokens.sizes[self.part_item] // part_counts[self.part_item]
        self.part_offset = (
            concat_ranges(np.zeros_like(part_counts), part_counts) * part_lengths
        )
        part_edits = self.max_edits[self.part_item] // part_counts[self.part_item]
        size_indices = _WINDOW_SIZES.searchsorted(part_lengths, "right") - 1

        self.pair_flags = np.zeros(32 << len(self.words).bit_length(), np.uint16)
        self.tables = []
        for size_idx in np.unique(size_indices).tolist():
            parts = np.flatnonzero(size_indices == size_idx)
            size = int(_WINDOW_SIZES[size_idx])
            starts = self.offsets[self.part_item[parts]] + self.part_offset[parts]
            windows = sliding_window_view(self.words, size)[starts]
            self.pair_flags[self._pair_slots(windows.ravel())] |= 1 << size_idx
            hasher = calibrate_hasher(size, part_edits[parts].max(), recall, seed)
            keys = hasher.keys(windows.astype(np.uint32))
            order = keys.argsort(axis=None)
            part_by_key = parts[order // keys.shape[1]].astype(np.int32)
            self.tables.append(
                _KeyTable(
                    size,
                    part_edits[parts].max(),
                    1 << size_idx,
                    hasher,
                    keys.ravel()[order],
                    part_by_key,
                )
            )

    def _pair_slots(self, word_hashes: np.ndarray) -> np.ndarray:
        return (ngram_hashes(word_hashes, 2) & len(self.pair_flags) - 1).view(np.int64)

    def _verify(
        self, item_idx: int, word_hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[int, int]:
        """Return ``(edits, end_word)`` of an item's best match near the candidate start offsets in one text."""
        pattern = self.words[
            self.offsets[item_idx] : self.offsets[item_idx + 1]
        ].tolist()
        margin = min(len(pattern), _WINDOW_SIZES[-1]) + 2 * self.max_edits[item_idx]
        matches = []
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > len(pattern) + 2 * margin) + 1
        ):
            span_start = max(cluster[0] - margin, 0)
            edits, end = find_best_match(
                pattern,
                word_hashes[span_start : cluster[-1] + len(pattern) + margin].tolist(),
            )
            matches.append((edits, span_start + end))
        return min(matches)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text index, item_id, edits, end_word)`` for each item found in each text."""
        tokens = tokenize_alphanumeric(texts)
        word_hashes, text_starts = tokens.padded(tokens.hashes(), _WINDOW_SIZES[-1], 0)
        text_ends = text_starts + tokens.sizes
        bigram_flags = self.pair_flags[self._pair_slots(word_hashes)]
        candidates = defaultdict(list)
        for table in self.tables:
            for starts, part_idx in table.collisions(word_hashes, bigram_flags):
                text_indices = text_starts.searchsorted(starts, "right") - 1
                item_starts = (
                    starts - text_starts[text_indices] - self.part_offset[part_idx]
                )
                for text_idx, start in zip(text_indices.tolist(), item_starts.tolist()):
                    candidates[text_idx, self.part_item[part_idx]].append(start)
        for (text_idx, item_idx), starts in candidates.items():
            edits, end = self._verify(
                item_idx,
                word_hashes[text_starts[text_idx] : text_ends[text_idx]],
                distinct(np.array(starts)),
            )
            if edits <= self.max_edits[item_idx]:
                yield text_idx, self.item_ids[item_idx], edits, end


def _search_texts(
    batches: Iterator[pa.RecordBatch], index: BenchmarkIndex
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        if leaks := list(index.search(batch["text"])):
            text_indices, *match_columns = map(list, zip(*leaks))
            yield pa.record_batch(
                [batch["doc_id"].take(text_indices), *match_columns],
                schema=_LEAKS_SCHEMA,
            )


def _iter_item_blocks(items: DataFrame, block_characters: int) -> Iterator[pa.Table]:
    """Stream items in blocks that exceed ``block_characters`` by less than one item. Yields at least one block."""
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    item_texts = deduplicate_by_id(items, "item_id").select(
        "item_id", sanitize_text().alias("text")
    )
    block, num_chars = [], 0
    for row in item_texts.orderBy("item_id").toLocalIterator():
        if num_chars >= block_characters:
            yield pa.Table.from_pylist(block, schema)
            block, num_chars = [], 0
        block.append(row.asDict())
        num_chars += len(row.text) + 1
    yield pa.Table.from_pylist(block, schema)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
    block_characters: int = 2_000_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, item_id, edits, end_word)`` for each ``(item_id, text)`` benchmark item found in a document.

    A document matches if the word-level edit distance from one of its spans to the item is at most ``max_edit_share``
    of the item's length, ignoring case and punctuation. There are no false positives, and exact copies are always
    found. Copies with the maximum allowed edits are found at a rate of at least ``recall``.

    Items are indexed and sent to the executors in blocks of ``block_characters``, with one pass over the documents
    per block. There is no minimum item length, so exclude items short enough to match by chance. Null texts and texts
    without words never match. Both inputs are deduplicated by id, rows with a null id are dropped, and extra columns
    are ignored.
    """
    texts, block_results = select_texts(docs), []
    for block in _iter_item_blocks(items, block_characters):
        search = partial(
            _search_texts, index=BenchmarkIndex(block, max_edit_share, recall, seed)
        )
        block_results.append(
            materialize(
                texts.mapInArrow(
                    search,
                    "doc_id bigint, item_id bigint, edits bigint, end_word bigint",
                )
            )
        )
    return reduce(DataFrame.unionByName, block_results)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize :func:`find_leaks` output as ``(doc_id, contaminated, item_ids, least_edits)`` for every document."""
    item_ids = F.sort_array(F.collect_list("item_id")).alias("item_ids")
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        item_ids, F.min("edits").alias("least_edits")
    )
    return (
        select_texts(docs)
        .join(leaks_by_doc, "doc_id", "left")
        .withColumn("contaminated", F.isnotnull("item_ids"))
        .select(
            "doc_id",
            "contaminated",
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "least_edits",
        )
    )


def _is_clean(index: BenchmarkIndex) -> Column:
    @F.arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_text_size(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            contaminated_indices = [
                text_idx for text_idx, *_ in index.search(batch["text"])
            ]
            yield pa.array(
                np.isin(np.arange(len(batch)), contaminated_indices, invert=True)
            )

    return is_clean(sanitize_text())


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
    block_characters: int = 2_000_000,
    seed: int = 0,
) -> DataFrame:
    """Drop the documents that :func:`find_leaks` would flag, leaving the rest unchanged. The filter runs map-side."""
    docs = deduplicate_by_id(docs)
    scratch_table = ScratchTable()
    for block_idx, block in enumerate(_iter_item_blocks(items, block_characters)):
        if block_idx:
            docs = materialize(docs, scratch_table)
        docs = docs.filter(
            _is_clean(BenchmarkIndex(block, max_edit_share, recall, seed))
        )
    return docs
