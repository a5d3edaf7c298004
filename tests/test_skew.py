"""Test that splitting skewed groups changes partitioning without changing results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpace.operators import skew
from tests.builders import FORCE_SPLIT_SETTINGS, make_df, make_session
from tests.comparison import assert_same_rows, collect_rows

KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from([None, None, None, "hot", "hot", ""]),
        st.none() | st.integers(0, 6),
    ),
    min_size=25,
    max_size=60,
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(KEYED_VALUES)
def test_skew_aware_windows_match_native_windows(splitting_spark, pairs):
    df = make_df(
        splitting_spark, [*pairs, ("rare", 1), ("rare", 0)], "key string, value int"
    )
    window = Window.partitionBy("key").orderBy("value")
    assert_same_rows(
        skew.with_lag(df, ["key"], ["value"], {"before": "value"}),
        df.select("*", F.lag("value").over(window)),
    )
    assert_same_rows(
        skew.with_row_index(df, ["key"], ["value"], "n"),
        df.select("*", F.row_number().over(window) - 1),
    )
    non_monotonic_df = df.withColumn("other", F.col("value") * 5 % 7)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        skew.with_preceding_max(
            non_monotonic_df, ["key"], ["value"], "top", F.col("other")
        ),
        non_monotonic_df.select("*", F.max("other").over(preceding_window)),
    )


@pytest.mark.parametrize(
    "value", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_is_distributed_across_partitions(spark, value):
    session = make_session(spark, {**FORCE_SPLIT_SETTINGS, skew.MAX_GROUP_ROWS: "200"})
    df = session.range(0, 20_000, numPartitions=8).selectExpr(
        "'hot' AS key", f"{value} AS value"
    )
    ranked_df = skew.with_row_index(df, ["key"], ["value"], "place").select(
        "place", F.spark_partition_id()
    )
    row_indices, partition_ids = zip(*collect_rows(ranked_df))
    assert sorted(row_indices) == list(range(20_000))
    assert max(map(partition_ids.count, set(partition_ids))) < 8000


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000"])
def test_splits_only_oversized_groups_when_max_listed_groups_is_exceeded(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 2)
    session = make_session(
        spark, {**FORCE_SPLIT_SETTINGS, skew.MAX_BROADCAST_BYTES: broadcast_bytes}
    )
    df = session.range(103).selectExpr("IF(id < 100, id % 5, id) AS key", "id")
    assert_same_rows(
        skew.split_oversized(df, ["key"])[0],
        [(row_id, row_id) for row_id in range(100, 103)],
    )
    ranked_df = skew.with_row_index(df, ["key"], [F.desc("id")], "place").filter(
        "id < 100"
    )
    assert_same_rows(
        ranked_df, [(row_id % 5, row_id, 19 - row_id // 5) for row_id in range(100)]
    )


def test_lookup_salts_all_hot_keys_when_max_listed_groups_is_exceeded(
    splitting_spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 2)
    session = make_session(
        splitting_spark, {**FORCE_SPLIT_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    )
    df = session.range(0, 960, numPartitions=16).selectExpr("id % 6 AS key")
    joined_df = skew.join_lookup(
        df, session.range(6).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    grouped = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
        "key", "value"
    )
    result = grouped.agg(F.count("*"), F.count_distinct("task") > 2)
    assert_same_rows(result, [(key, -key, 160, True) for key in range(6)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(splitting_spark, how):
    df = splitting_spark.range(0, 300, numPartitions=6).selectExpr(
        "id", "CAST(IF(id < 200, nullif(id % 3, 0), id) AS INT) AS key"
    )
    lookup = make_df(
        splitting_spark,
        [(None, "null"), (1, "one"), (1, "again"), (250, "rare"), (999, "unused")],
        "key bigint, name string",
    )
    assert_same_rows(
        skew.join_lookup(df, lookup, ["key"], how),
        skew.null_safe_join(df, lookup, ["key"], how),
    )
