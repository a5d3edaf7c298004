"""Tests for analytics on cleaned tracks, covering date boundaries and comparisons with brute-force results."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetpace import schemas
from fleetpace.analytics import encounters, track_forms, trackers, vehicles
from fleetpace.operators import kernels
from fleetpace.operators.tracks import build_track_fixes, track_legs
from fleetpace.queries import fleet
from fleetpace.sources.tables import load_table
from tests.builders import make_df, distance_metres, make_ping
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    run_sql_with_shared_definitions,
)

MIDNIGHT = datetime(2023, 1, 1)


def at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def douglas_peucker(track):
    (start, start_lat, start_lon), (end, end_lat, end_lon) = track[0], track[-1]
    errors = [0.0]
    for time, lat, lon in track[1:-1]:
        fraction = (time - start) / (end - start)
        errors.append(
            round(
                distance_metres(
                    lat,
                    start_lat + (end_lat - start_lat) * fraction,
                    lon,
                    start_lon + (end_lon - start_lon) * fraction,
                ),
                3,
            )
        )
    split_index = errors.index(max(errors))
    if errors[split_index] <= 100:
        return {track[0], track[-1]}
    return douglas_peucker(track[: split_index + 1]) | douglas_peucker(
        track[split_index:]
    )


def test_leg_of_exactly_five_minutes_can_cross_midnight(spark):
    pings = [
        make_ping("kept", at(-300)),
        make_ping("kept", at(0)),
        make_ping("silent", at(-301)),
        make_ping("silent", at(0)),
    ]
    legs_df = track_legs(make_df(spark, pings, schemas.PINGS_SCHEMA))
    assert collect_rows(
        legs_df.select("vehicle_number", "track_date", "delta_time_s")
    ) == [("kept", date(2023, 1, 1), 300)]


def test_duty_can_span_multiple_dates(spark):
    pings = [make_ping("1", at(1800 * step)) for step in range(-3, 100)] + [
        make_ping("1", at(1800 * 100 + 1))
    ]
    duties_df = vehicles.detect_duties(
        make_df(spark, pings, schemas.PINGS_SCHEMA)
    ).select("start_time", "end_time", "fixes")
    assert_same_rows(
        duties_df,
        [(at(-5400), at(1800 * 99), 103), (at(1800 * 100 + 1), at(1800 * 100 + 1), 1)],
    )


def test_detects_spike_with_neighbours_hours_apart_across_midnight(spark):
    pings = [
        make_ping("1", at(-14_000), 51.0, 19.0),
        make_ping("1", at(0), 54.0, 23.0),
        make_ping("1", at(14_000), 51.0, 19.0),
    ]
    assert collect_rows(
        trackers.gps_spikes(make_df(spark, pings, schemas.PINGS_SCHEMA)).select(
            "ping_time"
        )
    ) == [(MIDNIGHT,)]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_simplified_tracks_match_recursive_douglas_peucker(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    tracks = defaultdict(list)
    for vehicle, *fix in collect_rows(
        build_track_fixes(load_table(spark, data_dir, "pings")).select(
            "vehicle_number", "ping_time", "lat", "lon"
        )
    ):
        tracks[vehicle, fix[0].date()].append(tuple(fix))
    expected = [
        (vehicle, *fix)
        for (vehicle, _), track in tracks.items()
        for fix in douglas_peucker(sorted(track))
    ]
    assert_same_rows(fleet.simplify_tracks(spark, data_dir), expected)


def test_simplify_keeps_earliest_fix_when_errors_tie(spark):
    pings = [
        make_ping("1", at(60 * step), lat)
        for step, lat in enumerate([52.2, 52.2015, 52.2015, 52.2])
    ]
    simplified_df = track_forms.simplify(
        build_track_fixes(make_df(spark, pings, schemas.PINGS_SCHEMA))
    )
    assert_same_rows(
        simplified_df.select("ping_time"), [(at(0),), (at(60),), (at(180),)]
    )


def make_zigzag_track(num_fixes, noise=0.0):
    """Build a track that alternates between two positions every second."""
    rng = random.Random(1)
    offsets = [(n, n % 2 + rng.gauss(0, noise)) for n in range(num_fixes)]
    return pa.array(
        [
            [
                {
                    "clock_s": n,
                    "lat": 52.2 + 0.004 * offset,
                    "lon": 21.0 + 0.003 * offset,
                }
                for n, offset in offsets
            ]
        ]
    )


@pytest.mark.parametrize("tolerance_m", [100.0, 500.0])
@pytest.mark.parametrize("noise", [0.0, 1e-5, 0.05, 3.0])
def test_bounding_box_pruning_does_not_change_thinned_track(
    monkeypatch, noise, tolerance_m
):
    expected = kernels.thin_tracks(make_zigzag_track(601, noise), tolerance_m)
    monkeypatch.setattr(kernels, "_BOX_FIXES", 16)
    monkeypatch.setattr(kernels, "_LONG_SPAN_FIXES", 2)
    assert kernels.thin_tracks(make_zigzag_track(601, noise), tolerance_m) == expected


def test_thinning_zigzag_avoids_quadratic_rescans(monkeypatch):
    original_errors_m = kernels._errors_m
    scan_sizes = []

    def spy_errors_m(*args):
        scan_sizes.append(np.size(errors := original_errors_m(*args)))
        return errors

    monkeypatch.setattr(kernels, "_errors_m", spy_errors_m)
    assert len(kernels.thin_tracks(make_zigzag_track(16_000), 100.0)[0]) == 16_000
    assert sum(scan_sizes) < 0.1 * 16_000**2 / 2


@pytest.mark.parametrize(
    "centre", [(51.02, 19.03), (53.98, 22.95)], ids=["south", "north"]
)
def test_bunching_in_dense_cluster_matches_brute_force(spark, centre):
    rng, pings, buses = random.Random(5), [], []
    for vehicle in range(400):
        lat, lon = (rng.triangular(coord - 0.015, coord + 0.015) for coord in centre)
        north, east = rng.choice(
            [(1, 0), (-1, 0), (0, 1), (0, -1), (1, 0.4), (-0.6, 1), (-1, -1), (0.2, -1)]
        )
        start = (lat - north / 1000, lon - east / 1000)
        pings += [
            make_ping(str(vehicle), at(-30), *start),
            make_ping(str(vehicle), at(30), lat, lon),
        ]
        buses.append((lat, lon, lat - start[0], lon - start[1]))

    bunched = set()
    for bus_a, bus_b in combinations(buses, 2):
        if (
            distance_metres(bus_a[0], bus_b[0], bus_a[1], bus_b[1]) <= 200
            and bus_a[2] * bus_b[2] + bus_a[3] * bus_b[3] > 0
        ):
            bunched |= {bus_a, bus_b}
    assert 100 < len(bunched) < 400
    assert collect_rows(
        encounters.detect_bunching(
            track_legs(make_df(spark, pings, schemas.PINGS_SCHEMA))
        )
    ) == [("180", MIDNIGHT.date(), 400, len(bunched))]


def test_conflicts_in_large_brigade_match_brute_force(spark):
    rng = random.Random(6)
    starts = {str(vehicle): rng.randrange(1000) for vehicle in range(500)}
    spans = {
        vehicle: (start, start + rng.choice([0, 1, 5, 5, 20, 900]))
        for vehicle, start in starts.items()
    }
    pings = [
        make_ping(vehicle, at(second))
        for vehicle, span in spans.items()
        for second in span
    ]
    overlaps = [
        (a, b, min(spans[a][1], spans[b][1]) - max(starts[a], starts[b]))
        for a, b in combinations(sorted(spans), 2)
    ]
    conflicts_df = encounters.find_brigade_conflicts(
        build_track_fixes(make_df(spark, pings, schemas.PINGS_SCHEMA))
    )
    assert_same_rows(
        conflicts_df.select("vehicle_a", "vehicle_b", "overlap_s"),
        [pair for pair in overlaps if pair[2] > 0],
    )


def test_trackers_with_injected_faults_rank_first(splitting_spark):
    # Inject each fault type into every third ping of one vehicle, plus a single fault into a very short track.
    faults = {
        "jumps": {"lat": 53.0},
        "clock_errors": {"service_day": "20230301"},
        "repeats": {"ping_time": str(at(60))},
        "lost_positions": {"lat": 0.0, "lon": None},
    }
    pings = [
        make_ping("short", at(0)),
        make_ping("short", at(60), ping_time="no clock"),
        make_ping(None, at(0)),
    ]
    for vehicle in [*faults, *map(str, range(20))]:
        pings += [
            make_ping(
                vehicle,
                at(60 * step),
                **(faults.get(vehicle, {}) if step % 3 == 2 else {}),
            )
            for step in range(61)
        ]

    scores = (
        trackers.tracker_scores(make_df(splitting_spark, pings, schemas.PINGS_SCHEMA))
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in scores] == list(range(1, 26))
    assert {
        row.vehicle_number: (row.main_fault, row[row.main_fault]) for row in scores[:4]
    } == {fault: (fault, 40 if fault == "jumps" else 20) for fault in faults}
    assert scores[4].vehicle_number == "short"
    assert {(row.score, row.main_fault) for row in scores[5:]} == {(0.0, None)}


def test_fault_counts_match_reference_sql(spark, odd_dir):
    reference_sql = """
        SELECT vehicle_number, count(*),
               (SELECT count(*) FROM steps WHERE steps.vehicle_number = p.vehicle_number AND mps > 30),
               count(*) FILTER (t IS NULL OR t > landed_at OR t < strptime(service_day, '%Y%m%d') - INTERVAL 1 HOUR),
               count(*) - count(DISTINCT (ping_time, lat, lon)),
               count(*) - count(*) FILTER (lat BETWEEN 51 AND 54 AND lon BETWEEN 19 AND 23)
        FROM parsed_pings p WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number
    """
    fault_counts_df = fleet.faulty_tracker_scores(spark, odd_dir).select(
        "vehicle_number", "pings", *trackers.FAULTS
    )
    assert_same_rows(
        fault_counts_df, run_sql_with_shared_definitions(reference_sql, odd_dir)
    )
