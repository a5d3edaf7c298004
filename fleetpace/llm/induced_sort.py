"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

Induced sorting uses SA-IS (Nong, Zhang and Chan, 2009). PLCP follows Kärkkäinen, Manzini and Puglisi (2009).
"""

import numpy as np

from fleetpace.llm.arrays import (
    uint64_windows,
    sizes_to_offsets,
    concat_ranges,
    run_boundaries,
)

_BUCKETS_PER_LOOKAHEAD = 2048
_SCALAR_SCAN_THRESHOLD = 128


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes the type of its last one."""
    boundaries = run_boundaries(symbols)
    run_symbols = symbols[boundaries[:-1]]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(boundaries)
    )


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    """Write suffixes to the next free slots of their buckets, preserving order, and advance ``heads``."""
    order = buckets.argsort(kind="stable")
    buckets = buckets[order]
    boundaries = run_boundaries(buckets)
    unique_buckets = buckets[boundaries[:-1]]
    counts = boundaries[1:] - boundaries[:-1]
    slots[
        np.arange(len(order)) + (heads[unique_buckets] - boundaries[:-1]).repeat(counts)
    ] = suffixes[order]
    heads[unique_buckets] += counts


def _scan_scalar(
    slots: np.ndarray,
    heads: np.ndarray,
    predecessor_buckets: np.ndarray,
    start: int,
    stop: int,
) -> None:
    slots, heads, predecessor_buckets = map(
        memoryview, (slots, heads, predecessor_buckets)
    )
    for suffix in slots[start:stop]:
        if (bucket := predecessor_buckets[suffix]) >= 0:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _induce_pass(
    slots: np.ndarray,
    bucket_sizes: np.ndarray,
    buckets: np.ndarray,
    induce_mask: np.ndarray,
) -> None:
    """Run one induced sorting pass, inserting each suffix's predecessor if ``induce_mask`` selects it.

    All slots before the first pending slot are final, so they are processed in one vectorised batch. For small
    batches, as in long runs of one symbol, a scalar loop is faster.
    """
    heads = sizes_to_offsets(bucket_sizes)[:-1]
    ends = heads + np.bincount(buckets[induce_mask], minlength=len(bucket_sizes))
    predecessor_buckets = np.roll(np.where(induce_mask, buckets, -1), 1)
    scan_end = bucket = 0
    while bucket < len(bucket_sizes):
        is_pending = (
            heads[bucket : bucket + _BUCKETS_PER_LOOKAHEAD]
            < ends[bucket : bucket + _BUCKETS_PER_LOOKAHEAD]
        )
        first_pending = int(is_pending.argmax())
        if not is_pending[first_pending]:
            bucket += _BUCKETS_PER_LOOKAHEAD
            continue
        bucket += first_pending
        scan_start = scan_end
        scan_end = int(heads[bucket])
        if scan_end - scan_start < _SCALAR_SCAN_THRESHOLD:
            scan_end = scan_start + 2 * _SCALAR_SCAN_THRESHOLD
            _scan_scalar(slots, heads, predecessor_buckets, scan_start, scan_end)
        else:
            target_buckets = predecessor_buckets.take(slots[scan_start:scan_end])
            inducing = (target_buckets >= 0).nonzero()[0]
            _append_to_buckets(
                slots,
                heads,
                slots[scan_start:scan_end][inducing] - 1,
                target_buckets[inducing],
            )


def _induce(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the given order of the leftmost S-type (LMS) suffixes."""
    bucket_sizes = np.bincount(symbols)
    inverted = len(bucket_sizes) - 1 - symbols
    # Suffix 0 has no predecessor to insert, so 0 also serves as the empty-slot sentinel.
    slots = np.zeros(len(symbols), np.intp)
    _append_to_buckets(
        slots[::-1],
        sizes_to_offsets(bucket_sizes[::-1]),
        lms_positions[::-1],
        inverted[lms_positions[::-1]],
    )
    _induce_pass(slots, bucket_sizes, symbols, ~is_s_type)
    _induce_pass(slots[::-1], bucket_sizes[::-1], inverted, is_s_type & (symbols > 0))
    return slots


def _name_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Dense-rank the LMS substrings (each LMS position through the next), given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    mismatches = (
        symbols[concat_ranges(starts[same_length], lengths[same_length])]
        != symbols[concat_ranges(starts[same_length + 1], lengths[same_length])]
    )
    differs[same_length.repeat(lengths[same_length])[mismatches]] = True
    ranks = np.empty(len(order), np.int32)
    ranks[order] = sizes_to_offsets(differs)
    return ranks


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array with SA-IS. Requires at least two symbols, ending in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices[_induce(symbols, is_s_type, lms_positions)]
    order = order[order >= 0]
    ranks = _name_substrings(symbols, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return _induce(symbols, is_s_type, lms_positions[order])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    if not len(data):
        return np.zeros(0, np.intp)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length in bytes with its predecessor in the suffix array.

    If the same byte precedes both suffixes, the value is reducible: one less than at the previous position. Only
    irreducible values are computed by comparison, and they sum to O(n log n).
    """
    size = len(data)
    positions = np.arange(size)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    prev_byte = np.append(np.int16(-1), data)
    left = np.flatnonzero(
        (prev_byte[:-1] != prev_byte[predecessors]) & (predecessors < size)
    )
    right = predecessors[left]
    words = uint64_windows(data)
    match_end = positions.copy()
    offset = 0
    while len(left):
        diff_bits = words[left + offset] ^ words[right + offset]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        equal_bytes = np.minimum(equal_bytes, size - offset - np.maximum(left, right))
        match_end[left] += equal_bytes
        left = left[equal_bytes == 8]
        right = right[equal_bytes == 8]
        offset = offset + 8
    return np.maximum.accumulate(match_end) - positions
