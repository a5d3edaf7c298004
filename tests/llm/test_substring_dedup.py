"""Test induced suffix sorting and byte-level substring deduplication against brute-force references."""

import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpace.llm import queries, substring_dedup
from fleetpace.llm.induced_sort import permuted_lcp, suffix_array
from fleetpace.llm.substring_dedup import remove_repeated_substrings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_text,
    run_corpus_sql,
)


def assert_suffix_and_lcp_arrays(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data).tolist()
    assert order == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *order], order)
    ]
    assert permuted_lcp(data, np.array(order, int))[order].tolist() == expected_lcp


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab", b"aab", b"\xff"]), max_size=40).map(
        b"".join
    )
)
def test_suffix_array_handles_short_strings(text):
    assert_suffix_and_lcp_arrays(text)


def test_suffix_array_handles_long_strings_with_deep_recursion():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for text in (
        fibonacci,
        b"z" * 700 + b"a" * 700,
        bytes(random.Random(0).choices(b"abc", k=9000)),
    ):
        assert_suffix_and_lcp_arrays(text)


def brute_force_substring_dedup(texts, length):
    """Return the maximal removed spans and the remaining bytes for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def run_substring_dedup(spark, texts, *args):
    rows_by_id = collect_by_id(
        remove_repeated_substrings(make_documents(spark, texts), *args)
    )
    return [
        (list(map(tuple, rows_by_id[doc_id].spans)), rows_by_id[doc_id].kept)
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(8, 1 << 20), (30, 2000), (100, 1500)]
)
def test_substring_dedup_matches_brute_force_across_shard_sizes(
    spark, length, shard_bytes
):
    rng = random.Random(length)
    passages = [
        generate_text(rng, rng.randint(2, 40), "abcdeéż") for _ in range(12)
    ] + ["ha " * 150, "x" * 600, "\0" * 101]
    texts = [
        "".join(
            rng.choice(passages) + generate_text(rng, rng.randint(0, 3))
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += [texts[3]] * 30 + [None, "", "short"]
    assert run_substring_dedup(
        spark, texts, length, shard_bytes
    ) == brute_force_substring_dedup(texts, length)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    shared = generate_text(random.Random(1), 40)
    texts = [
        shared[:50],
        shared[50:100],
        f"<{shared[:100]}>",
        f"({shared[:99]})",
        f"[{shared[:100]}]",
        "a" * 101,
    ]
    spans = [spans for spans, _ in run_substring_dedup(spark, texts)]
    assert spans == [[], [], [], [], [(1, 101)], [(1, 101)]]


def test_finds_duplicates_across_sections_of_long_text(spark):
    long_text = generate_text(random.Random(2), 40_000)
    texts = [
        long_text + long_text[65_500:65_610],
        long_text[131_000:131_100],
        "€" * 30_000,
    ]
    assert run_substring_dedup(spark, texts) == brute_force_substring_dedup(texts, 100)


def test_skips_suffix_sort_for_chunks_sharing_anchor_only_with_exact_duplicates(
    monkeypatch,
):
    rng, sort_sizes = random.Random(3), []
    duplicate = generate_text(rng, 3000)
    texts = [
        duplicate,
        duplicate,
        f"<{duplicate[500:700]}>",
        generate_text(rng, 30) + "ha " * 40 + generate_text(rng, 30),
    ]
    empty_masks = pa.array(
        [[]] * len(texts),
        pa.list_(pa.struct({"first": pa.int32(), "bits": pa.int64()})),
    )
    sections = pa.record_batch(
        {
            "doc_id": range(len(texts)),
            "base": [0] * 4,
            "text": texts,
            "unique": empty_masks,
        }
    )
    shard = pa.concat_batches(
        list(substring_dedup._emit_shared_chunks([sections], 100))
    )
    shard = shard.sort_by(
        [(name, "ascending") for name in ("anchor", "doc_id", "start")]
    )

    def suffix_array_spy(data):
        sort_sizes.append(len(data))
        return suffix_array(data)

    monkeypatch.setattr(substring_dedup, "suffix_array", suffix_array_spy)
    actual = [
        span
        for batch in substring_dedup._search_shard(shard, 100)
        for span in batch.to_pylist()
    ]
    removed = {
        (span["doc_id"], offset)
        for span in actual
        if not span["text"]
        for offset in range(span["start"], span["end"])
    }
    expected = enumerate(spans for spans, _ in brute_force_substring_dedup(texts, 100))
    assert removed == {
        (doc_id, offset)
        for doc_id, spans in expected
        for span in spans
        for offset in range(*span)
    }
    assert 0 < sum(sort_sizes) < len(duplicate) / 4


def test_query_matches_reference_sql(spark, tiny_dir):
    expected = run_corpus_sql(queries.load_expected_sql("substring_dedup"), tiny_dir)
    assert_same_rows(queries.substring_dedup(spark, tiny_dir), expected)
