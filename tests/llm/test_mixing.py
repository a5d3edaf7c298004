"""Test that source mixing meets each source's target word count exactly."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetpace.llm import queries
from fleetpace.llm.mixing import cyclic_weights, mix_sources, plan_mix
from fleetpace.llm.ordering import range_sort, with_running_aggregate
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, collect_by_id, run_corpus_sql

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(spark):
    word_counts = {"B": [7] * 100, "a": [10, 0], "b": [25] * 5, None: [11] * 15}
    texts = [
        (source, "\n" + " \t".join(["word"] * count))
        for source, counts in word_counts.items()
        for count in counts
    ]
    return make_df(
        spark,
        [(n, text, "en", source, len(text)) for n, (source, text) in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def sum_sampled_by_source(plan_df):
    return plan_df.groupBy("source", "source_size", "target").sum("taken")


def test_prefix_sums_span_partitions_and_hot_key_is_split(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id < 2500, 'hot', 'rare') AS key"
    )
    summed_df = with_running_aggregate(
        range_sort(skewed_df, "key", "id"), "before", F.sum, F.lit(2), ["key"]
    )
    actual = collect_rows(summed_df.select("id", "before", F.spark_partition_id()))
    assert_same_rows(
        [row[:2] for row in actual], [(n, 2 * (n % 2500) or None) for n in range(3000)]
    )
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1000


def test_shortfall_of_capped_sources_is_redistributed(docs):
    # With 1000 words weighted 1:2:3:1, a is capped at 30 first; b only hits its cap of 375 after redistribution.
    weights_df = cyclic_weights(docs)
    assert_same_rows(weights_df, [("B", 1.0), ("a", 2.0), ("b", 3.0), (None, 1.0)])
    expected = [
        ("B", 700, 297.5, 298),
        ("a", 10, 30.0, 30),
        ("b", 125, 375.0, 375),
        (None, 165, 297.5, 298),
    ]
    assert_same_rows(sum_sampled_by_source(plan_mix(docs, weights_df)), expected)


def test_unweighted_sources_are_not_sampled_even_if_others_are_exhausted(spark, docs):
    weights_df = make_df(
        spark, [("a", 1.0), ("b", 0.0), ("B", None), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    assert_same_rows(
        sum_sampled_by_source(plan_mix(docs, weights_df)).filter("target > 0"),
        [("a", 10, 30.0, 30)],
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(docs):
    weights_df = cyclic_weights(docs)
    plan = collect_by_id(plan_mix(docs, weights_df))
    assert (
        plan
        == collect_by_id(plan_mix(docs.repartition(5), weights_df))
        != collect_by_id(plan_mix(docs, weights_df, seed=1))
    )


def test_mixed_word_counts_match_plan(docs):
    weights_df = cyclic_weights(docs)
    words_per_doc = Counter()
    mixed = mix_sources(docs, weights_df).collect()
    for row in mixed:
        words_per_doc[row.doc_id] += len(row.text.split())
        assert row.n_chars == len(row.text) and 0 <= row.epoch < 3
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    assert words_per_doc == dict(
        collect_rows(
            plan_mix(docs, weights_df).filter("taken > 0").select("doc_id", "taken")
        )
    )


def test_query_allocates_all_words_by_weight(spark, sample_dir):
    targets_sql = queries.load_expected_sql("uncapped_source_targets")
    assert_same_rows(
        sum_sampled_by_source(queries.source_mix(spark, sample_dir)),
        run_corpus_sql(targets_sql, sample_dir),
    )
