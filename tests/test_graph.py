"""Compare connected components and shortest paths with single-machine reference implementations."""

import heapq
import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetpace import schemas
from fleetpace.analytics.network import travel_times
from fleetpace.operators.graph import connected_components, shortest_paths
from fleetpace.operators.tracks import track_legs
from fleetpace.queries.fleet import travel_time_from_hub
from fleetpace.sources.tables import load_table
from tests.builders import make_df, distance_metres, make_ping
from tests.comparison import assert_same_rows, collect_rows


def dijkstra(edges, start):
    adjacency = defaultdict(list)
    distances = {}
    queue = [(0.0, start)]
    for source, target, cost in edges:
        adjacency[source].append((target, cost))
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for target, cost in adjacency[node]:
                heapq.heappush(queue, (distance + cost, target))
    return distances


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_connected_components_of_long_chain_star_and_pair(request, session):
    nodes = [f"{letter}{number}" for letter in "aZŻ" for number in range(30)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:50]
    star = nodes[50:88]
    pair = nodes[88:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
        ("alone", "alone"),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(
            make_df(request.getfixturevalue(session), edges, "a string, b string"),
            "a",
            "b",
        ),
        expected,
    )


def test_size_estimates_do_not_compound_across_iterations(splitting_spark, capsys):
    chain_df = splitting_spark.range(40).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    connected_components(chain_df, "a", "b").explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)\)", capsys.readouterr().out)


def test_shortest_paths_may_leave_and_reenter_a_region(spark):
    rng = random.Random(2)
    edges = [
        (rng.randrange(60), rng.randrange(70), rng.choice([0.0, rng.random(), 5.0]))
        for _ in range(220)
    ]
    distances_df = shortest_paths(
        make_df(spark, edges, "source bigint, target bigint, cost double"),
        3,
        lambda node: F.floor(node / 20),
    )
    assert_same_rows(distances_df, dijkstra(edges, 3).items())


def test_travel_times_match_dijkstra_on_observed_transitions(spark, sample_dir):
    legs_df = track_legs(load_table(spark, sample_dir, "pings"))
    transitions = defaultdict(list)
    arrival_counts = Counter()
    for *coordinates, distance, duration in collect_rows(
        legs_df.select(
            "prev_lat", "prev_lon", "lat", "lon", "delta_dist_m", "delta_time_s"
        )
    ):
        cell_indices = tuple(math.floor(degrees * 200) for degrees in coordinates)
        transitions[cell_indices[:2], cell_indices[2:]].append((distance, duration))
        arrival_counts[cell_indices[2:]] += 1

    edges = []
    for (source, target), legs in transitions.items():
        if source != target and len(legs) >= 2:
            distance, duration = map(sum, zip(*legs))
            centre_distance = distance_metres(
                *(
                    (cell[axis] + 0.5) / 200
                    for axis in (0, 1)
                    for cell in (source, target)
                )
            )
            edges.append((source, target, centre_distance / (distance / duration)))
    expected = dijkstra(
        edges, min(arrival_counts, key=lambda cell: (-arrival_counts[cell], cell))
    )
    assert len(expected) > 100
    assert_same_rows(
        travel_time_from_hub(spark, sample_dir),
        [(*cell, seconds) for cell, seconds in expected.items()],
    )


def test_travel_times_use_only_directed_edges_observed_at_least_twice(spark):
    def make_track(vehicle, *lat_offsets):
        return [
            make_ping(
                vehicle, datetime(2023, 1, 1, 8, n), 52.2025 + offset / 200, 21.0025
            )
            for n, offset in enumerate(lat_offsets)
        ]

    seen_twice = make_track("1", -1, 0, 0, 0, 1, 2) + make_track("2", -1, 0, 1, 2)
    seen_once = make_track("3", 2, 3)
    null_vehicle = make_track(None, 2, 3)
    gps_jumps = make_track("4", 0, 90) + make_track("5", 0, 90)
    legs_df = track_legs(
        make_df(
            spark,
            seen_twice + seen_once + seen_once + null_vehicle + gps_jumps,
            schemas.PINGS_SCHEMA,
        )
    )
    assert_same_rows(
        travel_times(legs_df),
        [(10440, 4200, 0.0), (10441, 4200, 60.0), (10442, 4200, 120.0)],
    )
