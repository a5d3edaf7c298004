"""Word tokenization for batches of texts. String operations run once per distinct token."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fleetpace.llm.arrays import sizes_to_offsets, concat_ranges


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    return pd.util.hash_array(
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens. ``codes[offsets[i]:offsets[i + 1]]`` are the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """Return the hash of each token."""
        return hash_strings(self.vocabulary)[self.codes]

    def padded(
        self, values: np.ndarray, pad_width: int, pad_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-token values with ``pad_width`` padding around each text, and each text's start offset."""
        starts = self.offsets[:-1] + pad_width * np.arange(1, len(self.offsets))
        padded_values = np.full(
            len(values) + pad_width * len(self.offsets), pad_value, values.dtype
        )
        padded_values[concat_ranges(starts, self.sizes)] = values
        return padded_values, starts

    def respelled(self, replacements: pa.Array) -> "Tokens":
        """Replace each vocabulary entry with the zero or more tokens of its replacement string."""
        subtokens = tokenize_whitespace(replacements)
        counts = subtokens.sizes[self.codes]
        codes = subtokens.codes[concat_ranges(subtokens.offsets[self.codes], counts)]
        return Tokens(
            subtokens.vocabulary, codes, sizes_to_offsets(counts)[self.offsets]
        )


def tokenize_whitespace(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace, without normalising the tokens."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(non_empty).dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def tokenize_alphanumeric(texts: pa.Array) -> Tokens:
    """Split texts into lowercase alphanumeric tokens, treating all other characters as delimiters."""
    tokens = tokenize_whitespace(texts)
    return tokens.respelled(
        pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM\pN]+", " "
        )
    )
