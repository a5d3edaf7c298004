"""HyperMinHash sketches (Yu and Weber, 2017): one-permutation MinHash with a 16-bit register per bucket.

The first byte of a hash selects its bucket. Each register encodes the bucket's minimum hash like a floating-point
number: the leading-zero count and the ten bits after the first set bit. Optimal densification (Shrivastava, 2017)
fills each empty bucket from a donor chosen in a bucket-specific order, so LSH banding also works for small sets.
"""

import numpy as np

from fleetpace.llm.arrays import run_boundaries, splitmix64

BUCKETS = 256
REGISTER_BYTES = 2
_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_BORROWED_FLAG = 1 << 15


def _donor_preferences() -> np.ndarray:
    """Build the (donor, borrower) table, with the donor's rank in the high byte and its index in the low byte."""
    sort_keys = splitmix64(
        np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64)
    ).reshape(BUCKETS, BUCKETS)
    return (
        sort_keys.argsort(axis=0).argsort(axis=0) << 8 | np.arange(BUCKETS)[:, None]
    ).astype(np.uint16)


_DONORS = _donor_preferences()


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute a set's registers from a non-empty array of uint64 hashes sorted in ascending order."""
    min_hashes = hashes[run_boundaries(hashes >> 56)[:-1]]
    occupied = (min_hashes >> 56).astype(np.intp)
    fraction, exponent = np.frexp((min_hashes << 8 >> 11 | 1) * 2.0**-53)
    mantissa = np.ldexp(fraction - 0.5, _MANTISSA_BITS + 1).astype(np.int32)
    sparse_registers = np.zeros(BUCKETS, np.uint16)
    sparse_registers[occupied] = (
        np.minimum(-exponent, _MAX_ZEROS) << _MANTISSA_BITS | mantissa
    )
    registers = sparse_registers[_DONORS[occupied].min(axis=0) & 0xFF] | _BORROWED_FLAG
    registers[occupied] = sparse_registers[occupied]
    return registers


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest band, in registers, whose false negative rate at ``threshold`` is at most ``miss_rate``."""
    widths = [
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
    ]
    if not widths:
        raise ValueError(
            f"{BUCKETS} registers cannot find a similarity of {threshold} that reliably"
        )
    return max(widths)


def expected_collisions(sizes: np.ndarray) -> np.ndarray:
    """Return the expected pairwise collisions between non-borrowed registers for disjoint sets of the given sizes."""
    upper_bounds = np.append(0.5 ** np.arange(_MAX_ZEROS + 1), 0)
    survival_probs = np.exp(np.outer(sizes, np.log1p(-upper_bounds / BUCKETS)))
    level_probs = np.diff(survival_probs, axis=1)
    return level_probs @ level_probs.T * (BUCKETS / 2**_MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise collision-corrected Jaccard estimates and the number of occupied buckets for each pair."""
    is_empty = registers >= _BORROWED_FLAG
    occupied_counts = BUCKETS - is_empty.astype(np.float32) @ is_empty.T.astype(
        np.float32
    )
    # Replace borrowed registers with a different sentinel on each side so they never match.
    left = np.where(is_empty, _BORROWED_FLAG, registers)
    right = np.where(is_empty, _BORROWED_FLAG + 1, registers)
    match_counts = np.array(
        [(row == right).sum(axis=1, dtype=np.uint16) for row in left]
    )
    return (
        match_counts - expected_collisions(sizes)
    ) / occupied_counts, occupied_counts


def may_reach_threshold(
    registers: np.ndarray, sizes: np.ndarray, threshold: float, deviations: float
) -> np.ndarray:
    """Flag sketch pairs whose Jaccard estimate is at most ``deviations`` standard deviations below ``threshold``.

    The occupied buckets sample the union without replacement, so estimates for small sets are almost exact.
    """
    estimate, sample_size = estimate_jaccard(registers, sizes)
    union_size = np.add.outer(sizes, sizes) / (1 + threshold)
    variance = (
        threshold
        * (1 - threshold)
        / sample_size
        * np.maximum(1 - sample_size / union_size, 0)
    )
    return estimate + deviations * np.sqrt(variance) + 1 / sample_size >= threshold
