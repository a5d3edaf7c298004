"""Tests for terminus, trip, layover and route detection, using synthetic buses with known routes and timetables."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetpace import schemas
from fleetpace.analytics import routes, trips, vehicles
from fleetpace.session import materialize
from fleetpace.sources.tables import load_pings_with_roadworks, load_table
from tests.builders import make_df, distance_metres, make_ping
from tests.comparison import assert_same_rows, collect_rows

WEST = (52.2, 21.0)
CORNER = (52.2, 21.049)
NORTH = (52.23, 21.049)
TRIP_MINUTES, LAYOVER_MINUTES, TRIPS = 20, 5, 5
FIRST_DEPARTURES = {
    "1": datetime(2022, 12, 31, 23),
    "2": datetime(2022, 12, 31, 23, 8),
    "3": datetime(2022, 12, 31, 23, 17),
}
EVENING = datetime(2023, 1, 2, 21)


def position(share):
    """Return the point at fraction ``share`` along the L-shaped route, whose two sections are of equal length."""
    (start, end), fraction = (
        ((WEST, CORNER), 2 * share) if share < 0.5 else ((CORNER, NORTH), 2 * share - 1)
    )
    return tuple(a + (b - a) * fraction for a, b in zip(start, end))


def on_circle(share):
    return 52.3 + 0.01 * math.sin(2 * math.pi * share), 21.0 + 0.016 * math.cos(
        2 * math.pi * share
    )


def on_800_metres(share):
    return 52.4 + 0.0072 * share, 21.0


def make_scheduled_pings(
    vehicle, departure, route, trip_minutes, total_minutes, line="180"
):
    """Build pings for a bus running back and forth on a route, starting one layover before its first departure."""
    rng, rows = random.Random(vehicle), []
    for minute in range(-LAYOVER_MINUTES, total_minutes):
        trip_no, elapsed = divmod(minute, trip_minutes + LAYOVER_MINUTES)
        progress = min(elapsed / trip_minutes, 1)
        lat, lon = (
            degrees + rng.gauss(0, 3e-5)
            for degrees in route(1 - progress if trip_no % 2 else progress)
        )
        rows.append(
            make_ping(
                vehicle, departure + timedelta(minutes=minute), lat, lon, line=line
            )
        )
    return rows


@pytest.fixture(scope="module")
def pings(spark):
    rows = []
    for vehicle, departure in FIRST_DEPARTURES.items():
        # Each bus stops reporting eight minutes into an extra trip, so that trip is partial.
        rows += make_scheduled_pings(
            vehicle, departure, position, TRIP_MINUTES, TRIPS * 25 + 8
        )
    spike_to_far_terminus = make_ping(
        "1", FIRST_DEPARTURES["1"] + timedelta(seconds=150), *NORTH
    )
    spike_during_layover = make_ping(
        "loop", EVENING + timedelta(minutes=22, seconds=30), *WEST, line="Z1"
    )
    rows += make_scheduled_pings("loop", EVENING, on_circle, 20, 76, "Z1")
    rows += make_scheduled_pings("shuttle", EVENING, on_800_metres, 3, 33, "Z2")
    rows += make_scheduled_pings(
        "coach",
        EVENING,
        lambda share: (51.1 + 2.8 * share, 19.1 + 3.8 * share),
        1800,
        1806,
        "far",
    )
    rows += [
        make_ping("lost", EVENING + timedelta(minutes=n), 52 + n / 300, line=None)
        for n in range(3)
    ]
    rows += [
        make_ping("new", EVENING + timedelta(minutes=n), 52 + n / 300, line="unseen")
        for n in range(4)
    ]
    dirty_rows = [
        *rows[:30],
        spike_to_far_terminus,
        spike_during_layover,
        make_ping(None, datetime(2023, 1, 1)),
    ]
    return make_df(spark, rows + dirty_rows, schemas.PINGS_SCHEMA)


@pytest.fixture(scope="module")
def termini(pings):
    return materialize(trips.line_termini(pings))


@pytest.fixture(scope="module")
def pieces(spark, pings, termini):
    weather_rows = [
        {"obs_date": date(2022, 12, 31), "obs_hour": 23, "coco": 1},
        {"obs_date": date(2023, 1, 1), "obs_hour": 0, "coco": 8},
    ]
    return materialize(
        trips.detect_trips(
            pings,
            make_df(spark, weather_rows * 2, schemas.WEATHER_HOURS_SCHEMA),
            termini,
        )
    )


def test_termini_match_layover_locations(termini):
    by_line = {row.line: row for row in termini.collect()}
    assert {line: row.termini for line, row in by_line.items()} == {
        "180": 2,
        "Z1": 1,
        "Z2": 2,
        "far": 2,
        "unseen": 0,
    }
    assert (
        distance_metres(by_line["180"].a_lat, WEST[0], by_line["180"].a_lon, WEST[1])
        < 15
    )
    assert (
        distance_metres(by_line["180"].b_lat, NORTH[0], by_line["180"].b_lon, NORTH[1])
        < 15
    )


def test_detected_trips_match_timetable(pieces):
    expected = [
        (
            vehicle,
            "trip",
            "b_to_a" if trip_no % 2 else "a_to_b",
            departure + timedelta(minutes=25 * trip_no),
            1200,
        )
        for vehicle, departure in FIRST_DEPARTURES.items()
        for trip_no in range(TRIPS)
    ]
    expected += [
        (vehicle, "partial", "b_to_a", departure + timedelta(minutes=125), 420)
        for vehicle, departure in FIRST_DEPARTURES.items()
    ]
    trips_df = pieces.filter("line = '180' AND kind != 'layover'")
    assert_same_rows(
        trips_df.select(
            "vehicle_number", "kind", "direction", "start_time", "duration_s"
        ),
        expected,
    )


def test_detects_loop_short_shuttle_and_thirty_hour_trips(pieces):
    trip_counts_df = (
        pieces.filter("kind = 'trip' AND line != '180'")
        .groupBy("line", "direction", "duration_s")
        .count()
    )
    expected = [
        ("Z1", "loop", 1200, 3),
        ("Z2", "a_to_b", 180, 2),
        ("Z2", "b_to_a", 180, 2),
    ]
    assert_same_rows(trip_counts_df, [*expected, ("far", "a_to_b", 30 * 3600, 1)])


def test_turnaround_at_terminus_counts_as_arrival_but_pass_through_does_not(
    spark, termini
):
    # On the 800 m line, the bus overshoots the far terminus and returns to it, then turns at the near one without stopping.
    fractions = [0, 0, 0.5, 1, 1.4, 1, 1, 1, 0.5, 0, 0.5]
    rows = [
        make_ping(
            "1", EVENING + timedelta(minutes=n), *on_800_metres(fraction), line="Z2"
        )
        for n, fraction in enumerate(fractions)
    ]
    trips_df = trips.detect_trips(
        make_df(spark, rows, schemas.PINGS_SCHEMA),
        make_df(spark, [], schemas.WEATHER_HOURS_SCHEMA),
        termini,
    )
    expected = [
        ("layover", 60),
        ("trip", 240),
        ("layover", 120),
        ("trip", 120),
        ("partial", 60),
    ]
    assert (
        collect_rows(trips_df.orderBy("start_time").select("kind", "duration_s"))
        == expected
    )


def test_unassigned_intervals_are_retained_with_reason(pieces):
    unassigned_df = pieces.filter("kind = 'unassigned'").select(
        "vehicle_number", "direction", "reason", "duration_s"
    )
    assert_same_rows(
        unassigned_df,
        [("lost", None, "no_line", 120), ("new", None, "no_termini", 180)],
    )


def test_trip_duration_across_midnight_is_split_by_weather_condition(pieces):
    midnight_trip_df = pieces.filter(
        "vehicle_number = '1' AND start_time = TIMESTAMP_NTZ '2022-12-31 23:50:00'"
    )
    assert_same_rows(
        midnight_trip_df.select("coco", F.inline("conditions")),
        [(1.0, 1.0, 540), (1.0, 8.0, 660)],
    )


def test_running_times_count_each_trip_once_in_its_worst_weather_band(pieces):
    running_times_df = trips.running_times(pieces).filter("line = '180'")
    assert_same_rows(
        running_times_df.groupBy("band").sum("trips"), [("best", 5), ("worst", 10)]
    )
    assert collect_rows(running_times_df.select("median_s", "p90_s").distinct()) == [
        (1200.0, 1200.0)
    ]


def test_layover_times_require_observed_arrival_and_departure(pieces):
    counts = [("180", "best", 5), ("180", "worst", 7), ("180", "unknown", 3)]
    counts += [("Z1", "unknown", 2), ("Z2", "unknown", 3)]
    assert_same_rows(
        trips.layover_times(pieces),
        [(*count, 300.0, 300.0, 300.0, 300.0) for count in counts],
    )


def test_layover_quantiles_interpolate(spark):
    rows = [("1", 2.0, 60 * minutes) for minutes in (1, 2, 3, 10)]
    durations_df = make_df(spark, rows, "line string, coco double, duration_s bigint")
    layovers_df = durations_df.selectExpr(
        "*", "'layover' AS kind", "false AS first_of_duty", "false AS last_of_duty"
    )
    assert_same_rows(
        trips.layover_times(layovers_df), [("1", "best", 4, 240.0, 78.0, 150.0, 474.0)]
    )


def test_route_shapes_follow_known_route_between_termini(pings, termini):
    route = [position(step / 1000) for step in range(1001)]
    shapes = routes.route_shapes(pings, termini).orderBy("point_no").collect()
    for direction in ("a_to_b", "b_to_a"):
        points = [
            point
            for point in shapes
            if (point.line, point.direction) == ("180", direction)
        ]
        nearest = [
            min(
                (distance_metres(point.lat, lat, point.lon, lon), step)
                for step, (lat, lon) in enumerate(route)
            )
            for point in points
        ]
        assert max(error for error, _ in nearest) < 15
        fix_indices = [round(step / 50) for _, step in nearest][
            :: 1 if direction == "a_to_b" else -1
        ]
        assert fix_indices == sorted(fix_indices) and (
            fix_indices[0],
            fix_indices[-1],
        ) == (0, 20)
        assert points[-1].along_km == pytest.approx(6.67, rel=0.02)
        assert [point.speed_kmph for point in points[1:-1]] == pytest.approx(
            [20] * (len(points) - 2), rel=0.05
        )

    loop_points, coach_points = (
        [point for point in shapes if point.line == line] for line in ("Z1", "far")
    )
    assert (loop_points[0].lat, loop_points[0].lon) == (
        loop_points[-1].lat,
        loop_points[-1].lon,
    )
    assert coach_points[-1].along_km / len(coach_points) == pytest.approx(
        routes.POINT_SPACING_M / 1000, rel=0.2
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_detected_intervals_sum_to_duty_totals(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    pings = load_pings_with_roadworks(spark, data_dir)
    trips_df = trips.detect_trips(pings, load_table(spark, data_dir, "weather_hours"))
    duty_start = F.expr(
        "max(IF(first_of_duty, start_time, NULL)) OVER (PARTITION BY vehicle_number ORDER BY start_time)"
    )
    totals_df = (
        trips_df.withColumn("duty", duty_start)
        .groupBy("vehicle_number", "duty")
        .sum("duration_s", "dist_km")
    )
    duties_df = (
        vehicles.detect_duties(pings)
        .filter("fixes > 1")
        .withColumn("seconds", F.expr("bigint(end_time - start_time)"))
    )
    assert_same_rows(
        totals_df,
        duties_df.select("vehicle_number", "start_time", "seconds", "dist_km"),
    )


def test_deviation_requires_three_fixes_and_prior_on_route_fix(spark):
    off_route_minutes = {
        "spike": [4],
        "two": [4, 5],
        "three": [4, 5, 6],
        "from depot": [0, 1, 2],
        "to depot": [7, 8, 9],
    }
    start = datetime(2022, 12, 31, 23, 55)
    rows = [
        make_ping(
            vehicle,
            start + timedelta(minutes=n),
            52.0005 + n * 0.004,
            21.001 + 0.01 * (index + 1) * (n in minutes),
        )
        for index, (vehicle, minutes) in enumerate(
            [*off_route_minutes.items(), ("usual", [])]
        )
        for n in range(10)
    ]
    deviations_df = routes.detect_deviations(make_df(spark, rows, schemas.PINGS_SCHEMA))
    assert_same_rows(
        deviations_df.select(
            "vehicle_number", "start_time", "fixes", "dist_km", "rejoined"
        ),
        [
            ("three", datetime(2022, 12, 31, 23, 59), 3, 0.889559, True),
            ("to depot", datetime(2023, 1, 1, 0, 2), 3, 0.889559, False),
        ],
    )
    # With only five duties, each makes up 20% of the total, enough for its path to count as a regular route.
    assert routes.detect_deviations(
        make_df(spark, rows[:50], schemas.PINGS_SCHEMA)
    ).isEmpty()
