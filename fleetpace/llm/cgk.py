"""Locality-sensitive hashing for edit distance using the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016).

A random walk scans a window from its start. At each step it emits the current symbol, then advances or stays based on
a random bit determined by the step and the symbol. Two walks misaligned by an edit drift until they realign on equal
symbols, after which their output matches again. A small edit distance therefore gives a small Hamming distance, and
sampling a few output positions yields an LSH key that similar windows often share.
"""

from dataclasses import dataclass

import numpy as np

_POSITIONS_PER_KEY = 4
_KEYS_PER_WALK = 4
_MAX_WALKS = 1 << 12
_MAX_CELLS_PER_BATCH = 1 << 22


def embed(windows: np.ndarray, step_multipliers: np.ndarray) -> np.ndarray:
    """Embed windows of 32-bit symbols. The output is indexed by ``(step, walk, window)`` and is 0 past a window's end.

    ``step_multipliers`` has an odd multiplier for each step and walk. The walk advances if the top bit of its product
    with the current symbol is set.
    """
    num_steps, num_walks = step_multipliers.shape
    padded = np.pad(windows, ((0, 0), (0, max(num_steps - windows.shape[1], 0))))
    cursors = np.tile(np.arange(len(padded)) * padded.shape[1], (num_walks, 1))
    embeddings = np.empty((num_steps, num_walks, len(padded)), np.uint32)
    for step in range(num_steps):
        embeddings[step] = padded.take(cursors)
        cursors += embeddings[step] * step_multipliers[step, :, None] >> 31
    return embeddings


@dataclass(frozen=True)
class EditHasher:
    """Random parameters for computing the LSH keys of fixed-length windows."""

    coins: np.ndarray
    places: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(
        cls, length: int, num_walks: int, rng: np.random.Generator
    ) -> "EditHasher":
        """Create a random hasher.

        A walk takes two steps per symbol on average, and each key samples one position from each quarter of the walk.
        """
        num_steps = 2 * length
        shape = (num_walks, _KEYS_PER_WALK, _POSITIONS_PER_KEY)
        positions = (
            (np.arange(_POSITIONS_PER_KEY) + rng.random(shape))
            * num_steps
            / _POSITIONS_PER_KEY
        )
        step_multipliers, key_multipliers = (
            rng.integers(1 << 32, size=size, dtype=np.uint32)
            for size in ((num_steps, num_walks), shape)
        )
        return cls(step_multipliers | 1, positions.astype(np.intp), key_multipliers | 1)

    @property
    def windows_at_once(self) -> int:
        """Number of windows that :meth:`keys` embeds per batch, which bounds its memory usage."""
        return max(_MAX_CELLS_PER_BATCH // max(self.coins.size, self.places.size), 1)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of 32-bit LSH keys per window."""
        walk_indices = np.arange(len(self.places))[:, None, None]
        key_batches = []
        for start in range(0, len(windows), self.windows_at_once):
            sampled = embed(windows[start : start + self.windows_at_once], self.coins)[
                self.places, walk_indices
            ]
            keys = ((sampled + 1) * self.multipliers[..., None]).sum(
                axis=2, dtype=np.uint32
            )
            key_batches.append(keys.reshape(-1, keys.shape[-1]).T)
        return np.concatenate(key_batches)


def _apply_random_edits(
    windows: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``num_edits`` random insertions, deletions or substitutions per window, truncating or padding to length."""
    num_windows, length = windows.shape
    columns = np.arange(length)
    for _ in range(num_edits):
        edit_pos = rng.integers(length, size=(num_windows, 1))
        shift = rng.integers(-1, 2, size=(num_windows, 1))
        source_indices = np.where(
            (columns == edit_pos) & (shift < 1),
            length,
            columns + shift * (columns >= edit_pos),
        )
        new_symbols = rng.integers(1 << 32, size=(num_windows, 1), dtype=np.uint32)
        windows = np.take_along_axis(
            np.hstack([windows, new_symbols]), source_indices, axis=1
        )
    return windows


def calibrate_hasher(
    length: int, max_edits: int, recall: float, seed: int
) -> EditHasher:
    """Return a hasher with enough walks to reach ``recall`` on simulated copies with ``max_edits`` edits each."""
    rng = np.random.default_rng([seed, length, max_edits])
    originals = rng.integers(
        1 << 32, size=(round(10 / (1 - recall)), length), dtype=np.uint32
    )
    edited = _apply_random_edits(originals, max_edits, rng)
    num_walks = 4
    while num_walks <= _MAX_WALKS:
        hasher = EditHasher.draw(length, num_walks, rng)
        if (hasher.keys(originals) == hasher.keys(edited)).any(axis=1).mean() >= recall:
            return hasher
        num_walks += num_walks // 2
    raise ValueError(
        f"a recall of {recall} is out of reach with {max_edits} edits in {length} words"
    )
