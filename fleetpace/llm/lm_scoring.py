"""Score documents by masked pseudo-likelihood: the probability of each word given its left and right context.

    log P(word | context)  =  log P(class of the word | context)  +  log P(word | its class)

The first term is predicted by a window network. The most frequent words each get their own class, and the rest are
bucketed by suffix. The second term is the word's exact relative frequency within its class, with one pseudo-count
per suffix class for unseen words. Every word in the corpus therefore has its own probability: counts of frequent words
are shipped to the executors with the model, and the unbounded long tail is joined from a vocabulary table.

The network is trained on every word of every document by iterative parameter mixing: each task trains locally, and
the parameters are averaged after each of a few rounds (McDonald, Hall and Mann, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_boundaries,
    rebatch_by_text_size,
)
from fleetpace.llm.corpus import materialize, select_texts
from fleetpace.llm.tokens import Tokens, tokenize_whitespace, hash_strings
from fleetpace.llm.window_network import Adam, NetworkShape, WindowNetwork

# Number of input ids and output classes reserved for the most frequent words, and for hashed suffix buckets.
_WORD_INPUTS, _ENDING_INPUTS = 1024, 512
_WORD_CLASSES, _ENDING_CLASSES = 64, 64
_BOUNDARY_INPUT = _WORD_INPUTS + _ENDING_INPUTS
_SHAPE = NetworkShape(
    inputs=_BOUNDARY_INPUT + 1, classes=_WORD_CLASSES + _ENDING_CLASSES
)

# Each epoch hashes the documents into 64 shards. Each round is a pair of (exclusive end shard, learning rate).
# Early rounds are short, so that the tasks converge on a rough model before training independently for longer.
_NUM_SHARDS = 64
_TRAINING_SCHEDULE = ((1, 0.02), (4, 0.015), (16, 0.01), (64, 0.004))
_BATCH_WORDS = 1024
_BLOCKS_PER_MERGE = 16


def _extract_word_features(texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Tokenize on whitespace and return the tokens, plus the hash and suffix bucket of each distinct word, lowercased."""
    words = tokenize_whitespace(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    suffixes = pc.utf8_slice_codeunits(lowercased, -2).dictionary_encode()
    buckets = (hash_strings(suffixes.dictionary) % _ENDING_INPUTS).astype(np.int32)
    return (
        words,
        hash_strings(lowercased).view(np.int64),
        buckets[suffixes.indices.to_numpy()],
    )


class _Examples(NamedTuple):
    """Per-word features of a block: context input ids, hash, class, and corpus count (0 for rare words)."""

    words: Tokens
    contexts: np.ndarray
    hashes: np.ndarray
    classes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class FrequentWords:
    """Hashes and counts of the most frequent words, sorted by descending count, and the total count of each class."""

    hashes: np.ndarray
    counts: np.ndarray
    class_totals: np.ndarray

    def examples(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _Examples]]:
        order = self.hashes.argsort()
        sorted_hashes = np.append(self.hashes[order], 0)
        ranks = np.append(order, -1)
        counts = np.append(self.counts, 0)
        context_offsets = np.delete(
            np.arange(-_SHAPE.reach, _SHAPE.reach + 1), _SHAPE.reach
        )
        for block in rebatch_by_text_size(batches):
            words, hashes, suffixes = _extract_word_features(block["text"])
            hash_order = hashes.argsort()
            indices = np.empty(len(hashes), np.intp)
            indices[hash_order] = sorted_hashes[:-1].searchsorted(hashes[hash_order])
            rank = np.where(sorted_hashes[indices] == hashes, ranks[indices], -1)
            inputs = np.where(
                (rank >= 0) & (rank < _WORD_INPUTS), rank, _WORD_INPUTS + suffixes
            ).astype(np.int16)
            classes = np.where(
                (rank >= 0) & (rank < _WORD_CLASSES),
                rank,
                _WORD_CLASSES + suffixes % _ENDING_CLASSES,
            )
            padded_inputs, starts = words.padded(
                inputs[words.codes], _SHAPE.reach, _BOUNDARY_INPUT
            )
            positions = concat_ranges(starts, words.sizes)
            contexts = np.stack(
                [padded_inputs.take(positions + offset) for offset in context_offsets],
                axis=1,
            )
            yield block, _Examples(
                words,
                contexts,
                *(values[words.codes] for values in (hashes, classes, counts[rank])),
            )


@dataclass(frozen=True)
class MaskedModel:
    """The network's ``parameters``, the frequent words, and the full ``(word, count)`` vocabulary table."""

    parameters: np.ndarray
    frequent: FrequentWords
    vocabulary: DataFrame


def _block_counts(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, hashes, suffixes = _extract_word_features(block["text"])
    return hashes, suffixes, np.bincount(words.codes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words, pre-aggregating several blocks at a time, which is cheaper than sending per-block counts to Spark."""
    block_counts = map(_block_counts, rebatch_by_text_size(batches))
    while columns := [
        np.concatenate(parts) for parts in zip(*islice(block_counts, _BLOCKS_PER_MERGE))
    ]:
        order = columns[0].argsort()
        hashes, suffixes, counts = columns = [column.take(order) for column in columns]
        run_starts = run_boundaries(hashes, suffixes)[:-1]
        totals = np.add.reduceat(counts, run_starts)
        yield pa.record_batch(
            {
                "word": hashes[run_starts],
                "ending": suffixes[run_starts],
                "count": totals,
            }
        )


def _select_frequent_words(vocabulary: DataFrame, limit: int) -> FrequentWords:
    """Collect at most ``limit`` of the most frequent words, using a count cutoff from a log-scale histogram."""
    histogram = vocabulary.groupBy(F.floor(16 * F.log2("count"))).agg(
        F.max("count"), F.count("*")
    )
    _, max_counts, bin_sizes = np.array(histogram.collect(), np.int64).reshape(-1, 3).T
    order = np.argsort(-max_counts)
    cutoff = max_counts[order][np.cumsum(bin_sizes[order]) > limit].max(initial=0)
    top_words = vocabulary.filter(F.col("count") > int(cutoff)).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    hashes, suffixes, counts = (
        top_words[name].to_numpy() for name in ("word", "ending", "count")
    )

    totals = np.append(np.zeros(_WORD_CLASSES), np.ones(_ENDING_CLASSES))
    for suffix, total in vocabulary.groupBy("ending").agg(F.sum("count")).collect():
        totals[_WORD_CLASSES + suffix % _ENDING_CLASSES] += total
    for rank, (suffix, word_count) in enumerate(zip(suffixes[:_WORD_CLASSES], counts)):
        totals[[rank, _WORD_CLASSES + suffix % _ENDING_CLASSES]] += (
            word_count,
            -word_count,
        )
    return FrequentWords(hashes, counts, np.maximum(totals, 1))


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    parameters: np.ndarray,
    frequent: FrequentWords,
    rate: float,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(_SHAPE, parameters)
    rng = np.random.default_rng(seed)
    n_words = 0
    optimiser = Adam(network.parameters, rate)
    for _, examples in frequent.examples(batches):
        order = rng.permutation(len(examples.classes))
        contexts = examples.contexts.take(order, axis=0)
        classes = examples.classes.take(order)
        for start in range(0, len(order), _BATCH_WORDS):
            minibatch = slice(start, start + _BATCH_WORDS)
            optimiser.step(network.gradient(contexts[minibatch], classes[minibatch]))
        n_words += len(order)
    if n_words:
        indices = np.arange(len(parameters))
        yield pa.record_batch(
            {
                "number": indices,
                "value": network.parameters,
                "words": np.full(len(indices), n_words),
            }
        )


def _train_round(
    texts: DataFrame,
    parameters: np.ndarray,
    frequent: FrequentWords,
    rate: float,
    seed: int,
):
    """Train on each partition and return the average of the resulting parameters, weighted by word count."""
    train = partial(
        _train_partition, parameters=parameters, frequent=frequent, rate=rate, seed=seed
    )
    local_params = texts.select("text").mapInArrow(
        train, "number bigint, value float, words bigint"
    )
    means = (
        local_params.groupBy("number")
        .agg(F.expr("sum(double(value) * words) / sum(words)").alias("value"))
        .toArrow()
    )
    return (
        means.sort_by("number")["value"].to_numpy().astype(np.float32)
        if len(means)
        else parameters
    )


def train_masked_model(
    docs: DataFrame, epochs: int = 1, frequent_words: int = 1 << 18, seed: int = 0
) -> MaskedModel:
    """Build the vocabulary and train the network on every word of the documents for ``epochs`` epochs.

    Text is tokenized on whitespace and lowercased. At most ``frequent_words`` words are collected and sent to the
    executors. Averaging makes the parameters depend slightly on how the documents are partitioned. If the corpus has
    no words, the model assigns every word the same probability.
    """
    texts = select_texts(docs)
    counts = texts.select("text").mapInArrow(
        _count_words, "word bigint, ending int, count bigint"
    )
    # Counts are already pre-aggregated in each task, so a partial aggregation before the shuffle would not help.
    vocabulary = materialize(
        counts.repartition("word")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    frequent = _select_frequent_words(vocabulary, frequent_words)
    parameters = _SHAPE.initial_parameters(
        frequent.class_totals / frequent.class_totals.sum(), seed
    )
    for epoch in range(epochs):
        shard = F.pmod(F.xxhash64(F.lit(seed), F.lit(epoch), "doc_id"), _NUM_SHARDS)
        start_shard = 0
        for end_shard, rate in _TRAINING_SCHEDULE:
            round_texts = texts.filter(shard.between(start_shard, end_shard - 1))
            parameters = _train_round(
                round_texts, parameters, frequent, rate / (epoch + 1), seed
            )
            start_shard = end_shard
    return MaskedModel(parameters, frequent, vocabulary.select("word", "count"))


def _score_texts(
    batches: Iterator[pa.RecordBatch], parameters: np.ndarray, frequent: FrequentWords
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``rare`` word hashes and a partial score that excludes their log-counts."""
    network = WindowNetwork(_SHAPE, parameters)
    log_totals = np.log(frequent.class_totals)
    for block, (words, contexts, hashes, classes, counts) in frequent.examples(batches):
        scores = np.log(np.maximum(counts, 1)) - log_totals[classes]
        for start in range(0, len(classes), _BATCH_WORDS):
            minibatch = slice(start, start + _BATCH_WORDS)
            scores[minibatch] += network.log_probabilities(
                contexts[minibatch], classes[minibatch]
            )
        rare = pa.ListArray.from_arrays(
            sizes_to_offsets(counts == 0)[words.offsets], hashes[counts == 0]
        )
        partial_scores = np.bincount(words.text_numbers(), scores, len(block)).astype(
            float
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.sizes,
                "known": partial_scores,
                "rare": rare,
            }
        )


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``(doc_id, n_words, pseudo_log_likelihood, pseudo_perplexity)`` for every document.

    The log-likelihood (natural log) is summed over all words; lower perplexity means closer to the training corpus. A
    null or blank text has no words, a log-likelihood of 0 and a null perplexity. Rows are deduplicated by id, rows
    with a null id are dropped, and other columns are ignored.
    """
    score = partial(_score_texts, parameters=model.parameters, frequent=model.frequent)
    scored = materialize(
        select_texts(docs).mapInArrow(
            score, "doc_id bigint, n_words bigint, known double, rare array<bigint>"
        )
    )
    # Frequent words were already scored map-side, so this join has no skewed keys.
    rare = scored.select("doc_id", F.explode("rare").alias("word")).join(
        model.vocabulary.filter("count > 1"), "word"
    )
    return (
        scored.join(
            rare.groupBy("doc_id").agg(F.sum(F.log("count")).alias("rest")),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id", "n_words", "known + coalesce(rest, 0) AS pseudo_log_likelihood"
        )
        .withColumn(
            "pseudo_perplexity",
            F.exp(-F.try_divide("pseudo_log_likelihood", "n_words")),
        )
    )
