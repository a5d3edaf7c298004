"""Test fuzzy lexicon matching and the toxicity model. All insults and conversations are synthetic test data."""

import random
import zlib
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpace.llm import queries
from fleetpace.llm.lexicon import LexiconMatcher, allowed_edits
from fleetpace.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import make_df
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_text,
    run_corpus_sql,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@cache
def distance_with_swaps(a, b):
    if not a or not b:
        return len(a + b)
    edits = [(a[1:], b, 1), (a, b[1:], 1), (a[1:], b[1:], a[0] != b[0])]
    edits += [(a[2:], b[2:], 1)] * (len(a) > 1 and a[:2] == b[1::-1])
    return min(distance_with_swaps(left, right) + cost for left, right, cost in edits)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.sets(st.text("abc", min_size=3, max_size=10), max_size=12),
    st.lists(st.text("abc", max_size=11)),
)
def test_automaton_matches_brute_force(terms, words):
    matcher = LexiconMatcher(dict.fromkeys(terms, 1.0))
    for word in [
        *words,
        *(term[1:] for term in terms),
        *(term[1::-1] + term[2:] + "a" for term in terms),
    ]:
        match_distances = [
            edits
            for term in terms
            if (edits := distance_with_swaps(word, term)) <= allowed_edits(term)
        ]
        match = matcher.match(word)
        assert (match and match.edits) == min(match_distances, default=None)


def test_stems_match_any_suffix_but_not_misspellings():
    matcher = LexiconMatcher({"grumb*": 0.5, "grumble": 1.0})
    matches = [
        matcher.match(word)
        for word in ("grumb", "grumbiest", "grumble", "grunble", "grunbiest")
    ]
    assert [match and match.term for match in matches] == [
        "grumb*",
        "grumb*",
        "grumble",
        "grumble",
        None,
    ]


def predict_toxicity(spark, model, texts):
    scores = collect_by_id(score_toxicity(make_documents(spark, texts), model))
    return {text: scores[doc_id].score >= 0.5 for doc_id, text in enumerate(texts)}


def test_distinguishes_misspelled_abuse_from_quotation_without_labels(spark):
    expected = {
        "Shut up, you idiot!": True,
        "you are an 1d10t": True,
        "what a MORRON you are": True,
        "you st*pid idoit": True,
        'She quoted "a nice day" and left. Go away now, you moron. It was "fine".': True,
        'The minister was called an "idiot" during the debate.': False,
        "He wrote “you are a moron” and later apologised for it.": False,
        "The word stupid comes from Latin.": False,
        "You are a dear friend.": False,
    }
    model = train_toxicity_model(
        make_documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert predict_toxicity(spark, model, list(expected)) == expected


def test_learns_toxic_terms_but_not_from_duplicates_or_benign_near_matches(spark):
    rng = random.Random(0)
    toxic = [
        f"{generate_text(rng, 9)} zwurg{generate_text(rng, 9)} quorzy {generate_text(rng, 9)}"
        for _ in range(30)
    ]
    toxic += ["the tuxuvy stood quorzy in the yard"] * 30
    clean = [
        f"{generate_text(rng, 15)} closer {generate_text(rng, 15)}" for _ in range(300)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    dirty_labels = [(0, 0), (None, 1), (70, None), (9999, 1)]
    model = train_toxicity_model(
        make_documents(spark, toxic + clean),
        make_df(spark, labels + dirty_labels, LABELS_SCHEMA),
    )
    expected = {
        "such a zwurgling": True,
        "a quorsy one": True,
        "the tuxuvy stood": False,
        "come closer": False,
    }
    assert predict_toxicity(spark, model, list(expected)) == expected


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    docs_df, labels_df = (
        queries.read_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.build_toxicity_model(
        spark, str(tmp_path)
    ) == queries.build_toxicity_model(spark, tiny_dir)


@pytest.mark.parametrize(("folder", "least_recall"), [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_query_meets_recall_and_precision_on_held_out_documents(
    spark, sample_dir, folder, least_recall
):
    data_dir = sample_dir.replace("sf0.01", folder)
    scored = collect_by_id(queries.toxicity(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labels = run_corpus_sql("SELECT doc_id, toxic FROM labels", data_dir)
    outcomes = [
        (toxic, scored[doc_id].predicted)
        for doc_id, toxic in labels
        if scored[doc_id].held_out
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(case) for case in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= least_recall * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )
