"""Compare detour detection with a brute-force reference on synthetic bus tracks that span midnight."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, product

from fleetpace import schemas
from fleetpace.analytics import routes
from tests.builders import make_df, make_ping
from tests.work import run_with_stage_metrics


def test_detours_match_brute_force_without_shuffling_individual_cells(spark):
    rng = random.Random(0)
    times = [datetime(2023, 1, 1, 21) + timedelta(minutes=n) for n in range(360)]
    stddevs = [30 if (time.minute + 2) % 60 < 4 else 7 for time in times]
    tracks = {
        str(bus): [
            tuple(round(rng.gauss(centre, stddev)) for centre in (52200, 10500))
            for stddev in stddevs
        ]
        for bus in range(30)
    }
    offsets = list(product((-1, 0, 1), repeat=2))
    buses_per_cell = Counter(
        cell
        for bus in tracks
        for cell in {(y + dy, x + dx) for y, x in tracks[bus] for dy, dx in offsets}
    )
    expected = []
    for bus, track in tracks.items():
        for is_on_route, indices in groupby(
            range(len(times)), lambda i: buses_per_cell[track[i]] * 5 >= len(tracks)
        ):
            indices = list(indices)
            if not is_on_route and len(indices) >= 2 and indices[0] > 0:
                expected.append(
                    (bus, times[indices[0]], len(indices), indices[-1] + 1 < len(times))
                )

    rows = [
        make_ping(bus, time, (y + 0.5) / 1000, (x + 0.5) / 500)
        for bus in tracks
        for time, (y, x) in zip(times, tracks[bus])
    ]
    actual, stages = run_with_stage_metrics(
        spark,
        lambda: routes.detect_deviations(
            make_df(spark, rows, schemas.PINGS_SCHEMA), 2
        ).collect(),
    )
    assert len(expected) > 10
    assert sorted(
        (row.vehicle_number, row.start_time, row.fixes, row.rejoined) for row in actual
    ) == sorted(expected)
    assert sum(stage.rows_shuffled for stage in stages) < 2 * len(rows)
