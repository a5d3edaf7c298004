"""Test segments and daily statistics against hand-calculated values for one day."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetpace import schemas
from fleetpace.operators.pings import union_pings
from fleetpace.operators.segments import to_segments
from fleetpace.operators.statistics import (
    line_rain_stats,
    line_stats,
    vehicle_stats,
    vehicle_weather_stats,
)
from fleetpace.operators.weather_join import join_weather, with_latest_condition
from fleetpace.plans.views import query_views, register_views
from tests.builders import (
    NEW_YEARS_EVE_PINGS,
    NEW_YEARS_EVE_WEATHER,
    make_df,
    make_ping,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def segments(spark):
    return to_segments(
        make_df(spark, reversed(NEW_YEARS_EVE_PINGS), schemas.PINGS_SCHEMA)
    )


@pytest.fixture(scope="module")
def weather(spark):
    return make_df(spark, NEW_YEARS_EVE_WEATHER, schemas.WEATHER_HOURS_SCHEMA)


def test_segments_retain_duplicates_and_unparseable_timestamps(segments):
    movement = segments.filter("vehicle_number IN ('1000', '1004')").select(
        "delta_time_s", F.round("delta_dist_m", 3), "speed_instant_mps"
    )
    assert_same_rows(
        movement,
        [
            (None, None, None),
            (60, 555.975, 9.266244),
            (0, 0.0, None),
            (120, 681.445, 5.678707),
            (3600, 10563.518, 2.934311),
            (None, None, None),
            (None, 1111.949, None),
            (600, 1111.949, 1.853249),
        ],
    )


def test_first_ping_of_each_service_day_has_null_prev_time(spark):
    pings = [
        make_ping("1", datetime(2022, 12, 31, 23, 59)),
        make_ping("1", datetime(2023, 1, 1, 0, 1)),
    ]
    assert collect_rows(
        to_segments(make_df(spark, pings, schemas.PINGS_SCHEMA)).select("prev_time")
    ) == [(None,), (None,)]


def test_distance_function_receives_latitudes_before_longitudes(spark):
    pings = make_df(
        spark,
        [
            make_ping("1", datetime(2023, 1, 1, 8), 2, 4),
            make_ping("1", datetime(2023, 1, 1, 9), 1, 3),
        ],
        schemas.PINGS_SCHEMA,
    )
    result = to_segments(
        pings,
        lambda lat, prev_lat, lon, prev_lon: lat * 1000
        + prev_lat * 100
        + lon * 10
        + prev_lon,
    )
    assert_same_rows(result.select("delta_dist_m"), [(None,), (1234.0,)])


def test_union_widens_members_losslessly_and_matches_columns_by_name(spark):
    union_lons = [{"member0": 21.01}, {"member1": 16777217}, {}, None]
    drifted_df = make_df(
        spark,
        [(52.0, lon) for lon in union_lons],
        "lat double, lon struct<member0: float, member1: int>",
    )
    combined_df = union_pings(
        drifted_df, make_df(spark, [(21, 53.0)], "lon int, lat double")
    )
    assert_same_rows(
        combined_df,
        [
            (52.0, 21.010000228881836),
            (52.0, 16777217.0),
            (52.0, None),
            (52.0, None),
            (53.0, 21.0),
        ],
    )


def test_vehicle_speed_is_total_distance_over_total_time(segments):
    assert_same_rows(
        vehicle_stats(segments).drop("service_day"),
        [
            ("18", "1002", "1", 5.559746, 0.5, 11.119493),
            ("18", "1004", "2", 2.223899, 0.166667, 13.343391),
            ("180", "1000", "1", 11.800938, 1.05, 11.238988),
            ("180", "1001", "02", 0.0, 0.5, 0.0),
            ("180", "1002", "3", 11.119493, 0.5, 22.238985),
            ("N01", "1003", "1", None, None, None),
        ],
    )


def test_line_speed_is_unweighted_mean_of_moving_vehicles(segments):
    assert_same_rows(
        line_stats(vehicle_stats(segments)).drop("service_day"),
        [
            ("18", 7.783645, 0.666667, 12.231442),
            ("180", 22.92043, 2.05, 16.738987),
            ("N01", None, None, None),
        ],
    )


def test_line_statistics_by_rain(segments, weather):
    assert_same_rows(
        line_rain_stats(vehicle_weather_stats(segments, weather, "rain")).drop(
            "service_day"
        ),
        [
            ("18", 1, 7.783645, 3.891822, 0.333333, 12.231442),
            ("180", 0, 11.675467, 3.891822, 0.338889, 27.798732),
            ("180", 1, 0.681445, 0.681445, 0.033333, 20.443346),
            ("N01", 0, None, None, None, None),
        ],
    )


def test_weather_join_drops_unmatched_segments_and_fans_out_on_duplicate_hours(
    segments, weather
):
    assert join_weather(segments, weather).count() == 12
    doubled_stats = vehicle_weather_stats(
        segments, weather.unionAll(weather), "coco"
    ).filter("vehicle_number = '1000'")
    assert_same_rows(
        doubled_stats.select("coco", "total_dist_km", "avg_speed_kmph"),
        [(2.0, 1.111949, 33.358478), (7.0, 1.36289, 20.443346)],
    )


def test_weather_join_uses_year_from_service_day(spark):
    stale_pings = make_df(
        spark,
        [make_ping("1", datetime(2021, 12, 31, 10), service_day="20221231")],
        schemas.PINGS_SCHEMA,
    )
    weather_rows = [
        {"obs_date": date(year, 12, 31), "obs_hour": 10, "coco": year}
        for year in (2021, 2022)
    ]
    assert collect_rows(
        join_weather(
            to_segments(stale_pings),
            make_df(spark, weather_rows, schemas.WEATHER_HOURS_SCHEMA),
        ).select("coco")
    ) == [(2022.0,)]


def test_weather_condition_is_valid_for_exactly_three_utc_hours(spark):
    observation = make_df(
        spark,
        [{"obs_date": date(2022, 7, 1), "obs_hour": 8, "coco": 4}],
        schemas.WEATHER_HOURS_SCHEMA,
    )
    coco_by_local_time = {
        (9, 59, 59): None,
        (10, 0, 0): 4.0,
        (13, 0, 0): 4.0,
        (13, 0, 1): None,
    }
    expected = [
        (datetime(2022, 7, 1, *local_time), coco)
        for local_time, coco in coco_by_local_time.items()
    ] + [(None, None)]
    assert_same_rows(
        with_latest_condition(
            make_df(spark, expected, "ping_time timestamp_ntz"), observation
        ),
        expected,
    )


def test_all_registered_views_are_queryable(spark, segments, weather):
    row_counts = {
        name: spark.table(name).count() for name in register_views(segments, weather)
    }
    assert row_counts == {
        "segments": 14,
        "weather": 3,
        "veh_stats": 6,
        "bus_weather": 12,
        "bus_weather_rain": 12,
        "bus_weather_rain_stats": 7,
    }
    assert collect_rows(
        query_views(segments, weather, "SELECT sum(rain) FROM bus_weather_rain")
    ) == [(4,)]
