"""Test that street closure detection shuffles bus positions only once. All positions are synthetic."""

from datetime import datetime, timedelta

from fleetpace import schemas
from fleetpace.analytics import closures, routes
from tests.builders import make_df, make_ping
from tests.work import run_with_stage_metrics


def test_closure_detection_shuffles_positions_once(spark):
    start = datetime(2023, 1, 2, 8)
    rows = [
        make_ping(
            str(bus),
            start + timedelta(minutes=n),
            52.0005 + n * 0.0005,
            21.001 + 0.01 * (bus < 3 and 50 <= n < 55),
        )
        for bus in range(20)
        for n in range(200)
    ]
    pings_df = make_df(spark, rows, schemas.PINGS_SCHEMA)
    actual, stages = run_with_stage_metrics(
        spark,
        lambda: closures.street_closures(routes.detect_deviations(pings_df)).collect(),
    )
    assert [(closure.vehicles, closure.detours) for closure in actual] == [(3, 3)]
    assert len(rows) <= sum(stage.rows_shuffled for stage in stages) < 1.5 * len(rows)
