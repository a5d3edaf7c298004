"""Test benchmark leak detection against a reference edit distance implementation. All items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpace.llm import cgk, queries
from fleetpace.llm.decontamination import find_best_match, drop_contaminated, find_leaks
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents,
    compute_edit_distances,
    generate_text,
    run_corpus_sql,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.integers(0, 3)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS, max_size=100))
def test_best_match_agrees_with_reference_edit_distance(pattern, text):
    distances = compute_edit_distances(pattern, text, anywhere=True)
    assert find_best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_cgk_embedding_realigns_after_insertion():
    rng = np.random.default_rng(0)
    original, unrelated = rng.integers(1 << 32, size=(2, 300), dtype=np.uint32)
    shifted = np.insert(original, 3, 1)[:-1]
    embeddings = cgk.embed(
        np.stack([original, shifted, unrelated]),
        cgk.EditHasher.draw(300, 200, rng).coins,
    )
    assert (original != shifted).mean() > 0.95
    assert (
        (embeddings[..., 0] != embeddings[..., 1]).mean()
        < 0.15
        < 0.95
        < (embeddings[..., 0] != embeddings[..., 2]).mean()
    )


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice([[], ["zzz"], ["zzz", edited[index]]])
    return edited


def test_meets_target_recall_at_max_edit_distance(spark):
    rng = random.Random(1)
    items = [words(rng, size) for size in (6, 9, 14, 19, 24, 37, 49, 63, 65, 150)]
    texts = [
        words(rng, rng.choice([0, 30]))
        + apply_random_edits(rng, item, len(item) // 5 + extra_edits)
        + words(rng, rng.choice([0, 30]))
        for item in items
        for extra_edits in [0] * 40 + [2] * 10
    ]
    distances = {
        (doc_id, doc_id // 50): min(
            compute_edit_distances(items[doc_id // 50], text, anywhere=True)
        )
        for doc_id, text in enumerate(texts)
    }
    expected = {
        (*pair, distance)
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) // 5
    }
    leaks = find_leaks(
        make_documents(spark, map(" ".join, texts)),
        make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    actual = set(collect_rows(leaks.drop("end_word")))
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 390


@pytest.mark.parametrize("block_characters", [1_000_000, 60])
def test_matching_ignores_case_punctuation_and_invalid_items(spark, block_characters):
    question = "Which river flows through the old town of Łomża?"
    repeated_text = "no " * 12
    items = [
        (1, question),
        (1, question),
        (2, question),
        (3, repeated_text),
        (6, "Łomża"),
    ]
    items += [(4, "?!"), (5, None), (None, question)]
    texts = [
        f"{generate_text(random.Random(2), 30_000)} WHICH river,\nflows through the “old” town of łomża",
        "no " * 500,
    ]
    texts += ["Which river flows through", "the old town of Łomża?"]
    tables = make_documents(spark, texts), make_df(spark, items, ITEMS_SCHEMA)
    assert collect_rows(
        drop_contaminated(*tables, block_characters=block_characters)
    ) == [(2, texts[2])]
    leaks = find_leaks(*tables, block_characters=block_characters)
    assert_same_rows(
        leaks,
        [
            (0, 1, 0, 30_009),
            (0, 2, 0, 30_009),
            (0, 6, 0, 30_009),
            (3, 6, 0, 5),
            (1, 3, 0, 12),
        ],
    )


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        make_documents(spark, ["some text"]), make_df(spark, [], ITEMS_SCHEMA)
    ).isEmpty()


def test_query_flags_documents_with_verbatim_leaks(spark, sample_dir):
    expected_sql = queries.load_expected_sql("verbatim_leaks")
    assert_same_rows(
        queries.decontamination(spark, sample_dir).drop("least_edits"),
        run_corpus_sql(expected_sql, sample_dir),
    )
