"""Test that exact deduplication produces the same groups on the heavy-hitter and regular code paths."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from fleetpace.llm import queries
from fleetpace.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_heavy_hitters,
    summarize_partition,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents, run_corpus_sql


def test_partition_summary_respects_size_and_error_bounds():
    rng = random.Random(0)
    stream = [str(int(rng.paretovariate(0.5))) for _ in range(5000)]
    batches = (
        pa.record_batch({"text_sha256": stream[start : start + 70]})
        for start in range(0, 5000, 70)
    )
    estimated_counts = dict(
        zip(
            *pa.Table.from_batches(summarize_partition(batches, counters=19))
            .to_pydict()
            .values()
        )
    )
    assert len(estimated_counts) <= 19
    assert all(
        count - 5000 / 20 <= estimated_counts.get(digest, 0) <= count
        for digest, count in Counter(stream).items()
    )


def test_heavy_hitters_have_exact_count_and_min_doc_id(spark):
    digest_expr = "CASE WHEN id % 3 = 2 THEN 'third' WHEN id >= 700 THEN 'late' ELSE string(id) END AS text_sha256"
    digests = spark.range(0, 900, numPartitions=7).selectExpr(
        "id AS doc_id", digest_expr
    )
    assert_same_rows(
        find_heavy_hitters(digests, counters=9), [("third", 2, 300), ("late", 700, 133)]
    )


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_deduplication_normalises_whitespace(spark, counters):
    groups = {
        "a b": ["a b", "a\tb", "a \r\n\v\f b"] * 5,
        " a b": ["\n a b"],
        "A b": ["A b"],
        "a\xa0b": ["a\xa0b"],
    }
    groups |= {"": [None, ""], " ": ["\t", "  "]}
    texts, expected = [], []
    for normalised, duplicates in groups.items():
        first_id, digest = len(texts), sha256(normalised.encode()).hexdigest()
        expected += [
            (first_id + i, first_id, len(duplicates), i == 0, digest)
            for i in range(len(duplicates))
        ]
        texts += duplicates
    docs = make_documents(spark, texts)
    assert_same_rows(exact_duplicate_groups(docs, counters), expected)
    assert_same_rows(
        drop_exact_duplicates(docs, counters),
        [(row[0], texts[row[0]]) for row in expected if row[3]],
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_dedup(spark, sample_dir),
        run_corpus_sql(queries.load_expected_sql("exact_dedup"), sample_dir),
    )
