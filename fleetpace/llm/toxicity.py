"""Lexicon-based toxicity scoring that tolerates misspellings and distinguishes quotation from abuse.

Training expands a small set of seed terms with the words and stems associated with toxic labels, in any language. It
then fits a logistic regression that maps a text's lexicon features to a probability. Scoring uses only the text and
requires no shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.abuse_evidence import (
    EvidenceExtractor,
    Lexicon,
    tokenize_with_quotes,
)
from fleetpace.llm.arrays import splitmix64, rebatch_by_text_size
from fleetpace.llm.corpus import (
    deduplicate_by_id,
    materialize,
    select_texts,
    sanitize_text,
)
from fleetpace.llm.lexicon import SUFFIX_WILDCARD, LexiconMatcher
from fleetpace.llm.tokens import Tokens

# Common English insults, treated as toxic unless the labelled documents show otherwise.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "scumbag",
    "stupid",
)

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_STEM_FORMS = 4
_MIN_TOXIC_DOCUMENTS = 3
# Per-document caps on a term's occurrence count and on its number of independent observations.
_USES_PER_DOCUMENT = 10
_WITNESSES_PER_DOCUMENT = 3
_SEED_PSEUDOCOUNT = 4
_MIN_LIFT = 0.5
# The intercept and the two feature weights to use when there are no labels.
_DEFAULT_COEFFICIENTS = (-4.0, 2.0, 3.0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression over the features extracted from its matches."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = _DEFAULT_COEFFICIENTS

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. The text must not be null."""
        lexicon, (intercept, *weights) = self.lexicon, self.coefficients

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = EvidenceExtractor(lexicon)
            for batch in rebatch_by_text_size(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                yield pa.array(
                    _sigmoid(intercept + extractor.features(batch["text"]) @ weights)
                )

        return toxicity(text)


def _iter_words_and_stems(tokens: Tokens) -> Iterator[pa.Array]:
    """Yield the vocabulary as whole words, then as stems of each length, with null where a word is too short."""
    yield tokens.vocabulary
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            pc.utf8_slice_codeunits(tokens.vocabulary, 0, length),
            length,
            length,
            SUFFIX_WILDCARD,
        )
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(tokens.vocabulary), length), stems, None
        )


def _build_hash_bitmaps(
    group_ids: np.ndarray, hashes: np.ndarray, size: int
) -> np.ndarray:
    """Build a 64-bit bitmap per group, setting one bit per hash. The bit count approximates the distinct count."""
    bitmaps = np.zeros(size, np.uint64)
    np.bitwise_or.at(bitmaps, group_ids, np.uint64(1) << (splitmix64(hashes) & 63))
    return bitmaps.view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's ``toxic`` and ``clean`` occurrences, and the documents, contexts and forms of the toxic ones."""
    for batch in rebatch_by_text_size(batches):
        tokens = tokenize_with_quotes(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        doc_idx = tokens.text_numbers()
        hashes, _ = tokens.padded(tokens.hashes(), 1, 0)
        toxic_idx = np.flatnonzero(is_toxic[doc_idx])
        padded_idx = toxic_idx + doc_idx[toxic_idx] + 1
        for terms in _iter_words_and_stems(tokens):
            encoded = terms.dictionary_encode("encode")
            term_ids = encoded.indices.to_numpy().astype(np.int64)[tokens.codes]
            size = len(encoded.dictionary)
            pairs, counts = np.unique(
                term_ids * len(batch) + doc_idx, return_counts=True
            )
            pair_terms = pairs // len(batch)
            toxic = is_toxic[pairs % len(batch)]
            counts = counts.clip(max=_USES_PER_DOCUMENT)
            columns = {
                "entry": encoded.dictionary,
                "toxic": np.bincount(pair_terms, counts * toxic, size).astype(np.int64),
                "clean": np.bincount(pair_terms, counts * ~toxic, size).astype(
                    np.int64
                ),
                "documents": np.bincount(pair_terms[toxic], minlength=size),
                "contexts": _build_hash_bitmaps(
                    term_ids[toxic_idx],
                    hashes[padded_idx - 1] + 3 * hashes[padded_idx + 1],
                    size,
                ),
                "forms": _build_hash_bitmaps(
                    term_ids[toxic_idx], hashes[padded_idx], size
                ),
            }
            yield pa.record_batch(columns).drop_null()


def _learn_term_weights(counts: DataFrame, max_terms: int) -> dict[str, float]:
    """Return weights for the terms significantly associated with toxic documents, correcting for multiple testing.

    Duplicates of a toxic document also repeat its harmless words, but in the same contexts, so a term's number of
    independent observations is capped at its number of distinct contexts. A stem must occur with several suffixes;
    otherwise "pathetic" would cause "path" to be flagged.
    """
    total = F.col("toxic") + F.col("clean")
    has_enough_forms = ~F.col("entry").endswith(SUFFIX_WILDCARD) | (
        F.bit_count("forms") >= _MIN_STEM_FORMS
    )
    eligible = has_enough_forms & (
        F.least("documents", F.bit_count("contexts")) >= _MIN_TOXIC_DOCUMENTS
    )
    base_rate, num_tests = counts.agg(
        F.try_divide(F.sum("toxic"), F.sum(total)), F.count_if(eligible)
    ).first()
    if not base_rate or base_rate == 1:
        return {}
    toxic_rate = F.col("toxic") / total
    clean_kl_term = F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    effective_count = F.least(
        F.col("documents") * _WITNESSES_PER_DOCUMENT, F.bit_count("contexts")
    )
    llr = (
        effective_count
        / toxic_rate
        * (toxic_rate * F.log(toxic_rate / base_rate) + clean_kl_term)
    )
    candidates = counts.filter(
        eligible & ((toxic_rate - base_rate) / (1 - base_rate) >= _MIN_LIFT)
    ).withColumn("surprise", llr)
    # A log-likelihood ratio (LLR) of s arises by chance with probability below exp(-s), so few false positives pass.
    significant = candidates.filter(
        F.col("surprise") >= math.log(num_tests + 100)
    ).orderBy(F.desc("surprise"), "entry")
    return dict(
        significant.select("entry", F.col("toxic") / (total + 1)).take(max_terms)
    )


def _compute_seed_weights(counts: DataFrame, seeds: list[str]) -> dict[str, float]:
    weight = (F.col("toxic") + _SEED_PSEUDOCOUNT) / (
        F.col("toxic") + F.col("clean") + _SEED_PSEUDOCOUNT
    )
    return dict.fromkeys(seeds, 1.0) | dict(
        counts.filter(F.col("entry").isin(seeds)).select("entry", weight).collect()
    )


def _filter_fuzzy_matches(
    batches: Iterator[pa.RecordBatch], weights: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    matcher = LexiconMatcher(weights)
    for batch in batches:
        matches = ((word, matcher.match(word)) for word in batch["entry"].to_pylist())
        yield batch.filter(
            pa.array(
                [bool(match) and match.term != word for word, match in matches],
                pa.bool_(),
            )
        )


def _build_allowlist(
    counts: DataFrame, weights: Mapping[str, float], limit: int
) -> frozenset[str]:
    """Return words such as "closer" that fuzzy-match a lexicon term but are common in clean documents."""
    clean_words = counts.filter(
        ~F.col("entry").endswith(SUFFIX_WILDCARD)
        & F.expr("clean >= 2 AND clean > toxic")
    )
    fuzzy_matches = clean_words.mapInArrow(
        partial(_filter_fuzzy_matches, weights=weights), clean_words.schema
    )
    return frozenset(
        row.entry for row in fuzzy_matches.orderBy(F.desc("clean"), "entry").take(limit)
    )


def _extract_features(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    extractor = EvidenceExtractor(lexicon)
    for batch in rebatch_by_text_size(batches):
        amount, density = extractor.features(batch["text"]).round(2).T
        yield pa.record_batch(
            {"amount": amount, "density": density, "toxic": batch["toxic"]}
        )


def _fit_coefficients(examples: DataFrame, lexicon: Lexicon) -> tuple[float, ...]:
    """Fit the regression on grouped feature counts by Newton's method, with a unit Gaussian prior around the defaults."""
    features = examples.mapInArrow(
        partial(_extract_features, lexicon=lexicon),
        "amount double, density double, toxic boolean",
    )
    grouped = np.array(
        sorted(features.groupBy(*features.columns).count().collect()), float
    ).reshape(-1, 4)
    inputs = np.column_stack([np.ones(len(grouped)), grouped[:, :2]])
    labels = grouped[:, 2]
    counts = grouped[:, 3]
    coefficients = prior = np.array(_DEFAULT_COEFFICIENTS)

    def loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, (1 - 2 * labels) * (inputs @ weights))
            + ((weights - prior) ** 2).sum() / 2
        )

    while True:
        predicted = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (counts * (predicted - labels)) + coefficients - prior
        step = np.linalg.solve(
            inputs.T * (counts * predicted * (1 - predicted)) @ inputs + np.eye(3),
            gradient,
        )
        while loss(coefficients - step) >= loss(coefficients):
            if np.abs(step).max() < 1e-6:
                return tuple(coefficients.tolist())
            step /= 2
        coefficients = coefficients - step


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = SEED_TERMS,
    max_examples: int = 100_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train a model on the documents that have a ``(doc_id, toxic)`` label of 0 or 1.

    At most ``max_examples`` labels are sampled by id hash, which bounds the size of the broadcast and the memory used
    by the regression. Training adds at most ``max_terms`` terms to the lexicon and at most 20 times as many words to
    its allowlist. Null labels are ignored, and conflicting labels resolve to toxic. Without any labels, the model
    falls back to the seed terms and default coefficients.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )
    count_aggs = [F.sum(name).alias(name) for name in ("toxic", "clean", "documents")]
    bitmap_aggs = [F.bit_or(name).alias(name) for name in ("contexts", "forms")]
    schema = "entry string, toxic bigint, clean bigint, documents bigint, contexts bigint, forms bigint"
    counts = materialize(
        examples.mapInArrow(_count_terms, schema)
        .groupBy("entry")
        .agg(*count_aggs, *bitmap_aggs)
    )
    weights = _learn_term_weights(counts, max_terms) | _compute_seed_weights(
        counts, list(seed_terms)
    )
    lexicon = Lexicon(weights, _build_allowlist(counts, weights, 20 * max_terms))
    return ToxicityModel(lexicon, _fit_coefficients(examples, lexicon))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every document, with scores between 0 and 1.

    Null and empty texts get the same score as any text with no lexicon match. Rows are deduplicated by id, rows with a
    null id are dropped, and other columns are ignored.
    """
    return select_texts(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, with their columns unchanged."""
    return deduplicate_by_id(docs).filter(model.score(sanitize_text()) < threshold)
