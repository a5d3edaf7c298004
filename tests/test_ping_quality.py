"""Test data quality counts on synthetic pings skewed by one heavily duplicated record."""

from datetime import datetime, timedelta

from fleetpace import schemas
from fleetpace.analytics.quality import ping_quality
from tests.builders import make_df, make_ping, make_session
from tests.work import run_with_stage_metrics


def test_counts_duplicates_with_bounded_task_size(spark):
    session = make_session(
        spark,
        {"spark.fleetpace.rowsPerTask": "400", "spark.fleetpace.maxGroupRows": "100"},
    )
    times = [datetime(2023, 1, 2, 8) + timedelta(minutes=n) for n in range(150)]
    distinct_pings = [
        make_ping(str(bus), time) for bus in range(60) for time in times[:50]
    ] + [make_ping(None, time) for time in times]
    pings = make_df(
        session,
        distinct_pings + distinct_pings[50:60] + distinct_pings[:1] * 3000,
        schemas.PINGS_SCHEMA,
    )
    (daily_counts,), stages = run_with_stage_metrics(
        session,
        lambda: ping_quality(
            pings, make_df(session, [], schemas.DRIFTED_PINGS_SCHEMA)
        ).take(2),
    )
    assert (
        daily_counts.pings,
        daily_counts.vehicles,
        daily_counts.repeats,
        daily_counts.no_label,
    ) == (6160, 60, 3010, 150)
    assert (
        max(stage.rows_read / stage.tasks for stage in stages if stage.rows_read) <= 400
    )
    assert sum(stage.rows_shuffled for stage in stages) < 4000
