"""Abusive language features based on lexicon matches weighted by their context."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetpace.llm.arrays import sizes_to_offsets
from fleetpace.llm.lexicon import LexiconMatcher
from fleetpace.llm.tokens import Tokens, tokenize_whitespace

_QUOTATION_MARKS = '"“”„«»'

# Cue words for reported or mentioned speech and for direct address, in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = (
    "said says wrote called calling quoted word words term insult slur "
    "sagte schrieb nannte wort beleidigung "
    "dit écrit traité mot insulte "
    "dijo escribió llamó palabra insulto"
).split()
_SECOND_PERSON_WORDS = (
    "you your yourself dich dir dein deine bist toi vous eres usted".split()
)

# Context window size (in tokens) and match weight multiplier for each cue type.
_QUOTATION_REACH, _QUOTED = 30, 0.2
_REPORTING_REACH, _REPORTED = 6, 0.3
_ADDRESSING_REACH, _ADDRESSED = 4, 2.0


def tokenize_with_quotes(texts: pa.Array) -> Tokens:
    """Tokenize into lowercase words and quotation marks, stripping symbols that mask a letter inside a word."""
    raw_tokens = tokenize_whitespace(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.vocabulary), r"(\pL)[@$!*](\pL)", r"\1\2"
    )
    normalized = pc.replace_substring_regex(
        normalized, rf"([{_QUOTATION_MARKS}])|[^\pL\pM\pN]", r" \1 "
    )
    return raw_tokens.respelled(normalized)


def context_factors(tokens: Tokens, hits: np.ndarray) -> np.ndarray:
    """Return a multiplier per position in ``hits``. Quotes and reported speech lower it; direct address raises it."""
    text_indices = tokens.offsets.searchsorted(hits, "right") - 1
    start = tokens.offsets[text_indices]
    end = tokens.offsets[text_indices + 1]

    def running_count(cues: list[str]) -> np.ndarray:
        return sizes_to_offsets(
            pc.is_in(tokens.vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)[
                tokens.codes
            ]
        )

    def has_cue_before(counts: np.ndarray, window_size: int) -> np.ndarray:
        return counts[hits] > counts[np.maximum(hits - window_size, start)]

    def has_cue_after(counts: np.ndarray, window_size: int) -> np.ndarray:
        return counts[np.minimum(hits + 1 + window_size, end)] > counts[hits + 1]

    quote_counts, report_counts, address_counts = map(
        running_count,
        (list(_QUOTATION_MARKS), _REPORTED_SPEECH_WORDS, _SECOND_PERSON_WORDS),
    )
    quote_is_open = (quote_counts[hits] - quote_counts[start]) % 2 == 1
    quoted = (
        quote_is_open
        & has_cue_before(quote_counts, _QUOTATION_REACH)
        & has_cue_after(quote_counts, _QUOTATION_REACH)
    )
    reported = has_cue_before(report_counts, _REPORTING_REACH)
    addressed = (
        has_cue_before(address_counts, _ADDRESSING_REACH)
        | has_cue_after(address_counts, _ADDRESSING_REACH)
    ) & ~quoted
    return (
        np.where(quoted, _QUOTED, 1)
        * np.where(reported, _REPORTED, 1)
        * np.where(addressed, _ADDRESSED, 1)
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus an allowlist (``ordinary``) of words that resemble a term but are not misspellings."""

    weights: Mapping[str, float]
    ordinary: frozenset[str] = frozenset()


class EvidenceExtractor:
    """Extracts features from batches of texts, reusing the lexicon automaton's cached state across batches."""

    def __init__(self, lexicon: Lexicon):
        self._matcher = LexiconMatcher(lexicon.weights)
        self._ordinary = lexicon.ordinary

    def _strength(self, word: str) -> float:
        match = self._matcher.match(word)
        return match.strength if match and word not in self._ordinary else 0.0

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return ``log1p`` of each text's total evidence score and of its score per 100 tokens."""
        tokens = tokenize_with_quotes(texts)
        vocabulary = tokens.vocabulary.to_numpy(zero_copy_only=False)
        strengths = np.fromiter(
            map(self._strength, vocabulary), float, len(vocabulary)
        )[tokens.codes]
        hits = np.flatnonzero(strengths)
        evidence = np.bincount(
            tokens.text_numbers()[hits],
            strengths[hits] * context_factors(tokens, hits),
            len(texts),
        )
        # Smooth the rate with 20 extra tokens so that one weak match in a very short text does not inflate it.
        return np.log1p(
            np.column_stack([evidence, 100 * evidence / (tokens.sizes + 20)])
        )
