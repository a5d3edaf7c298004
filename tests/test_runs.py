"""Test sessionisation of synthetic steps into single-day and multi-day runs."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetpace import schemas
from fleetpace.analytics.vehicles import DUTY_BREAK_S, duty_steps
from fleetpace.operators.tracks import with_runs
from tests.builders import make_df, make_ping, make_session
from tests.work import run_with_stage_metrics


def test_only_runs_at_date_boundaries_are_reshuffled(spark):
    session = make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    start = datetime(2023, 1, 1, 8)
    duties = {str(bus): (200, 1) for bus in range(20)} | {"three dates": (150, 20)}
    pings = [
        make_ping(bus, start + timedelta(minutes=n * interval_minutes), 52 + n / 1000)
        for bus, (fix_count, interval_minutes) in duties.items()
        for n in range(fix_count)
    ]

    def collect_runs():
        steps = (
            duty_steps(make_df(session, pings, schemas.PINGS_SCHEMA))
            .filter("on_date")
            .selectExpr("*", "begins_duty AS opens")
        )
        runs = with_runs(
            steps, DUTY_BREAK_S, {"fixes": F.lit(1)}, ["lat"], ["ping_time"]
        )
        return runs.select(
            "vehicle_number", "so_far.fixes", "run.fixes", "run.lat", "run.ping_time"
        ).collect()

    result, stages = run_with_stage_metrics(session, collect_runs)
    assert sorted(map(tuple, result)) == sorted(
        (bus, n + 1, fix_count, 52 + (fix_count - 1) / 1000, start)
        for bus, (fix_count, _) in duties.items()
        for n in range(fix_count)
    )
    assert sum(stage.rows_shuffled for stage in stages) < 1.2 * len(pings)
