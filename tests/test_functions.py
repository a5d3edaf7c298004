"""Tests for column expressions and day argument helpers."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from fleetpace.days import previous_day, require_days
from fleetpace.functions.clock import clock_seconds, clock_time, parse_timestamp
from fleetpace.functions.geo import EARTH_RADIUS_M, equirectangular_m, haversine_m
from fleetpace.functions.measures import is_finite, rain_flag, weather_band
from fleetpace.functions.text import parse_cell_number, format_cell
from tests.builders import make_df
from tests.comparison import collect_rows


def evaluate_expression(spark, data_type, inputs, expression):
    return [
        value
        for (value,) in collect_rows(
            make_df(spark, [(value,) for value in inputs], f"x {data_type}").select(
                expression
            )
        )
    ]


def test_parse_timestamp_requires_exact_format_and_valid_date(spark):
    # Synthetic malformed timestamps.
    malformed = [
        "2022-12-31T10:00:00",
        "2022-12-31 10:00",
        "2022-02-30 10:00:00",
        "2022-12-31 10:00:00 ",
        "2022-1-5 10:00:00",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", ["2022-12-31 10:00:00", *malformed], parse_timestamp("x")
    )
    assert parsed == [datetime(2022, 12, 31, 10)] + [None] * len(malformed)


def test_timestamp_arithmetic_ignores_session_time_zone(splitting_spark):
    timestamps = [
        datetime(2023, 3, 26, 1, 59, 50),
        datetime(2023, 3, 26, 2, 30),
        datetime(2023, 3, 26, 3, 0, 10),
        datetime(1, 1, 1),
    ]
    seconds = evaluate_expression(
        splitting_spark, "timestamp_ntz", timestamps, clock_seconds("x")
    )
    assert seconds[2] - seconds[0] == 3620
    assert (
        evaluate_expression(splitting_spark, "bigint", seconds, clock_time("x"))
        == timestamps
    )


@pytest.mark.parametrize("distance", [equirectangular_m, haversine_m])
def test_distances(spark, distance):
    pairs = [
        (52.205, 52.2, 21.0, 21.0),
        (52.205, 52.205, 21.01, 21.0),
        (91.0, 91.0, 181.0, 181.0),
        (52.2, None, 21.0, 21.0),
    ]
    distances_df = make_df(
        spark, pairs, "a double, b double, c double, d double"
    ).select(distance("a", "b", "c", "d"))
    assert collect_rows(distances_df) == [
        (pytest.approx(555.975, abs=1e-3),),
        (pytest.approx(681.445, abs=1e-3),),
        (0.0,),
        (None,),
    ]


def test_haversine_handles_antipodes_and_out_of_range_coordinates(spark):
    pairs_df = make_df(
        spark,
        [(52.2, -52.2, 21.0, -159.0), (91.0, 89.0, 181.0, 1.0)],
        "a double, b double, c double, d double",
    )
    distances = [
        value
        for (value,) in collect_rows(pairs_df.select(haversine_m("a", "b", "c", "d")))
    ]
    assert distances == pytest.approx([math.pi * EARTH_RADIUS_M, 0], abs=1)


def test_weather_categories(spark):
    bands = evaluate_expression(
        spark, "double", [2, 3, 5, 6, None, math.nan], weather_band("x")
    )
    assert bands == ["best", "average", "average", "worst", None, None]
    assert evaluate_expression(spark, "double", [0, 0.1, None], rain_flag("x")) == [
        0,
        1,
        0,
    ]


def test_is_finite_is_false_for_nan_and_infinity(spark):
    assert evaluate_expression(
        spark, "double", [0, math.nan, -math.inf, None], is_finite("x")
    ) == [True, False, False, None]


def test_format_cell_matches_python_str(spark):
    values = [
        7.0,
        0.0,
        -2.5,
        4e-05,
        -1.25e-9,
        0.0001,
        0.00025,
        1e7,
        123456789.125,
        1e16,
        1.5e300,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    assert evaluate_expression(
        spark, "double", values, format_cell("x", "double")
    ) == list(map(str, values))


def test_parse_cell_number_accepts_only_finite_decimals(spark):
    inputs = [
        "7.0",
        "4e-05",
        "-3",
        ".5",
        "None",
        "nan",
        "inf",
        "1e999",
        "5d",
        "0x1p3",
        "",
    ]
    assert (
        evaluate_expression(spark, "string", inputs, parse_cell_number(F.col("x")))
        == [7.0, 4e-05, -3.0, 0.5] + [None] * 7
    )


@pytest.mark.parametrize(
    "days", [[], ["2022-12-31"], ["20221232"], ["../20221231"], ["2022W526"]]
)
def test_require_days_rejects_empty_or_invalid_days(days):
    with pytest.raises(ValueError):
        require_days(days)


@pytest.mark.parametrize(
    ("now", "expected"),
    [
        (datetime(2022, 12, 31, 23, 10, tzinfo=UTC), "20221231"),
        (datetime(2023, 3, 26, 22, 10, tzinfo=UTC), "20230326"),
        (datetime(2022, 10, 30, 22, 30, tzinfo=UTC), "20221029"),
        (datetime(2023, 1, 1, 23, 30), "20221231"),
    ],
)
def test_previous_day_handles_dst_transitions(now, expected):
    assert previous_day(now, "Europe/Warsaw") == expected
