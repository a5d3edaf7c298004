"""Test HyperMinHash against known similarities, and near-duplicate classes against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetpace.llm import hyperminhash, near_dedup, queries
from fleetpace.llm.linking import cluster_within_groups
from fleetpace.llm.near_dedup import near_duplicate_classes, shared_shingles
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents, run_corpus_sql, words


def build_sketches(*hash_sets):
    return np.stack(
        [hyperminhash.sketch(np.sort(hashes)) for hashes in hash_sets]
    ), np.array(list(map(len, hash_sets)))


def make_overlapping_sets(rng, union_size, jaccard):
    hashes = rng.integers(1 << 64, size=union_size, dtype=np.uint64)
    n_shared = round(union_size * jaccard)
    n_exclusive = (union_size - n_shared) // 2
    return hashes[: n_shared + n_exclusive], hashes[n_exclusive:]


@pytest.mark.parametrize("union", [10, 200, 20_000])
def test_sets_at_threshold_share_a_band_and_pass_similarity_filter(union):
    rng = np.random.default_rng(union)
    width = hyperminhash.band_width(0.8, 1e-5)
    estimates = []
    for _ in range(200):
        registers, sizes = build_sketches(*make_overlapping_sets(rng, union, 0.8))
        matches = (registers[0] == registers[1])[
            : hyperminhash.BUCKETS // width * width
        ]
        assert matches.reshape(-1, width).all(axis=1).any()
        assert hyperminhash.may_reach_threshold(
            registers, sizes, 0.8, deviations=4.9
        ).all()
        estimates.append(hyperminhash.estimate_jaccard(registers, sizes)[0][0, 1])
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.006)


def test_estimate_corrects_for_random_collisions_between_disjoint_sets():
    registers, sizes = build_sketches(
        *np.random.default_rng(0).integers(1 << 64, size=(400, 5000), dtype=np.uint64)
    )
    pairs = np.triu_indices(len(sizes), 1)
    uncorrected = (registers[pairs[0]] == registers[pairs[1]]).mean()
    assert uncorrected > 1e-4
    assert (
        abs(hyperminhash.estimate_jaccard(registers, sizes)[0][pairs].mean())
        < uncorrected / 10
    )


def get_shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_near_dedup(texts, size):
    shingles, labels = [get_shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            merged = (labels[a], labels[b])
            labels = [min(merged) if label in merged else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_shingle_intersection_counts_are_exact():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("aAbcdefg", k=count))
        for count in (1, 2, 3, 3, 40, 5000, 6000)
    ] + ["É é", " "]
    expected = [
        [len(get_shingles(a, 4) & get_shingles(b, 4)) for b in texts] for a in texts
    ]
    assert shared_shingles(pa.array(texts), 4).tolist() == expected


@pytest.mark.parametrize("block_size", [128, 5])
def test_near_duplicate_classes_match_brute_force(spark, block_size):
    rng = random.Random(3)
    base_words = words(rng, 120)
    chain_words = words(rng, 400)
    boundary_words = words(rng, 54)
    texts = [
        " ".join(word if rng.random() > 0.025 else "x" + word for word in base_words)
        for _ in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    template = words(rng, 104)
    texts += [
        " ".join(template + words(rng, n_unique))
        for n_unique in [*range(9, 40), *range(13, 30)]
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[11:]),
        " ".join(base_words),
    ]
    texts += ["One two", " one\tTWO\n", "one two three", "É", "é", None, "", " ", ""]
    rng.shuffle(texts)
    actual_df = near_duplicate_classes(
        make_documents(spark, texts), shingle_words=5, block_size=block_size
    )
    assert_same_rows(actual_df, brute_force_near_dedup(texts, 5))


def test_large_cluster_needs_linear_comparisons_in_bounded_tiles(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def match_all_except_first(items):
        assert len(items) < 100
        comparisons.add(len(items) ** 2)
        is_similar = items.field("id").to_numpy() > 0
        return np.outer(is_similar, is_similar)

    members_df = spark.range(6000).selectExpr(
        "0L AS group", "id AS doc_id", "struct(id) AS item", "0.05D AS load"
    )
    components_df = cluster_within_groups(members_df, match_all_except_first)
    assert_same_rows(components_df, [(node, 1) for node in range(2, 6000)])
    assert comparisons.value < 6000 * 120


@pytest.mark.parametrize(("own_words", "copied"), [(16, 1), (40, 750)])
def test_shared_template_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, own_words, copied
):
    items_compared = spark.sparkContext.accumulator(0)
    are_similar = near_dedup._are_similar
    rng = random.Random(4)

    def are_similar_spy(items, **kwargs):
        items_compared.add(len(items))
        return are_similar(items, **kwargs)

    monkeypatch.setattr(near_dedup, "_are_similar", are_similar_spy)
    template = words(rng, 104)
    texts = [" ".join(template + words(rng, own_words)) for _ in range(1500)]
    texts += [f"{text} again" for text in texts[700 : 700 + copied]]
    duplicates_df = near_duplicate_classes(
        make_documents(spark, texts), block_size=10
    ).filter("NOT kept")
    assert_same_rows(
        duplicates_df.select("doc_id", "component_id"),
        [(1500 + n, 700 + n) for n in range(copied)],
    )
    # A document is in at most two neighbourhoods, with two tiles each. An all-pairs comparison would put it in 150 tiles.
    assert items_compared.value < 5 * len(texts)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_dedup(spark, sample_dir),
        run_corpus_sql(queries.load_expected_sql("near_dedup"), sample_dir),
    )
