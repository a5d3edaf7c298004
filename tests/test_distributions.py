"""Tests for quantiles, box plot summaries and histograms."""

from collections import defaultdict

import numpy as np
import pytest

from fleetpace.operators.distributions import (
    box_plot_outliers,
    box_plot_summary,
    exact_quantiles,
    histogram,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows


def make_grouped_df(spark, groups):
    return make_df(
        spark,
        [(key, float(value)) for key, values in groups.items() for value in values],
        "key string, value double",
    )


def numpy_quantiles(groups, probabilities):
    return [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(3)
    return {
        None: rng.normal(20, 6, 301),
        "ties": rng.integers(0, 4, 80),
        "edges": range(11),
        "constant": [5] * 20,
        "one": [-2],
    }


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_quantiles_match_numpy(request, session, samples):
    probabilities = {"least": 0.0, "median": 0.5, "p85": 0.85, "greatest": 1.0}
    df = make_grouped_df(request.getfixturevalue(session), samples)
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", probabilities),
        numpy_quantiles(samples, probabilities),
    )


def test_quantiles_of_oversized_groups_are_exact(spark):
    df = spark.range(0, 400_003, numPartitions=7).selectExpr(
        "nullif(id % 3, 0) AS key",
        "IF(id % 3 = 1, floor(sqrt(id) / 100), exp(pmod(hash(id), 1000003) / 1e5)) AS value",
    )
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p9999": 0.9999}
    groups = defaultdict(list)
    for key, value in collect_rows(df):
        groups[key].append(value)
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", probabilities),
        numpy_quantiles(groups, probabilities),
    )


def test_histograms_match_numpy(spark, samples):
    expected = []
    for key, values in samples.items():
        counts, edges = (array.tolist() for array in np.histogram(values))
        expected += [
            (key, i, edges[i], edges[i + 1], count) for i, count in enumerate(counts)
        ]
    assert_same_rows(
        histogram(make_grouped_df(spark, samples), ["key"], "value"), expected
    )


def test_whiskers_end_at_data_points_and_are_clamped_to_quartiles(spark):
    df = make_grouped_df(
        spark,
        {
            "spread": [*range(1, 10), 100],
            "clamped": [0, 0, 0, 100],
            "on the fence": [-2, 1, 2, 3, 6],
        },
    )
    assert_same_rows(
        box_plot_summary(df, ["key"], "value"),
        [
            ("spread", 10, 3.25, 5.5, 7.75, 1.0, 9.0, 1),
            ("clamped", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1),
            ("on the fence", 5, 1.0, 2.0, 3.0, -2.0, 6.0, 0),
        ],
    )
    assert_same_rows(
        box_plot_outliers(df, ["key"], "value"),
        [("spread", 100.0, "high", 14.5), ("clamped", 100.0, "high", 62.5)],
    )
