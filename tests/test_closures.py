"""Detours count as a street closure only when several buses take them at about the same place and time."""

import os
from datetime import datetime, timedelta

import pytest

from fleetpace.analytics.closures import street_closures
from fleetpace.queries import fleet
from fleetpace.queries.catalog import load_expected_sql
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows

DEVIATIONS_SCHEMA = (
    "vehicle_number string, start_time timestamp_ntz, end_time timestamp_ntz, line string, "
    "lat double, lon double, dist_km double, rejoined boolean"
)


def at(minutes):
    return datetime(2022, 10, 29, 22) + timedelta(minutes=minutes)


def make_detour(vehicle, minutes, lat, line="180", rejoined=True):
    return str(vehicle), at(minutes), at(minutes + 5), line, lat, 21.001, 1.5, rejoined


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_closures_span_cell_and_day_boundaries_but_not_gaps(request, session):
    across_boundaries = [
        make_detour(1, 119, 52.2049, "9"),
        make_detour(2, 119, 52.2051),
        make_detour(3, 179, 52.2050),
    ]
    multi_day = [make_detour(hour % 4, 60 * hour, 52.301) for hour in range(48)]
    single_vehicle = [make_detour(1, minutes, 52.401) for minutes in (0, 20, 40)]
    not_rejoined = [
        make_detour(vehicle, 0, 52.501, rejoined=False) for vehicle in range(3)
    ]
    time_gap = [
        make_detour(1, 0, 52.601),
        make_detour(2, 59, 52.601),
        make_detour(3, 120, 52.601),
    ]
    cell_gap = [
        make_detour(1, 0, 52.701),
        make_detour(2, 0, 52.704),
        make_detour(3, 0, 52.711),
    ]
    rows = (
        across_boundaries
        + multi_day
        + single_vehicle
        + not_rejoined
        + time_gap
        + cell_gap
    )
    expected = [
        (at(119), at(184), 52.205, 21.001, "180", 2, 3, 3, 4.5),
        (at(0), at(47 * 60 + 5), 52.301, 21.001, "180", 1, 4, 48, 72.0),
    ]
    assert_same_rows(
        street_closures(
            make_df(request.getfixturevalue(session), rows, DEVIATIONS_SCHEMA)
        ),
        expected,
    )


def test_empty_input_yields_no_closures(spark):
    assert street_closures(make_df(spark, [], DEVIATIONS_SCHEMA)).isEmpty()


def test_query_matches_expected_sql_on_dataset_large_enough_for_closures(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    closures_df = fleet.street_closures(spark, data_dir)
    assert not closures_df.isEmpty()
    assert_matches_sql(closures_df, load_expected_sql("street_closures"), data_dir)
