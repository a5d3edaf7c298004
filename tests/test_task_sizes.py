"""Scaling up the synthetic input increases the number of tasks, not the rows per task."""

from datetime import date, datetime, timedelta

import pytest

from fleetpace import schemas
from fleetpace.models.line_recognition import recognise_lines
from fleetpace.operators.tracks import build_track_fixes
from tests.builders import make_df, make_ping, make_session
from tests.work import run_with_stage_metrics


@pytest.mark.parametrize("buses", [20, 60])
def test_line_recognition_task_size_is_bounded(spark, buses):
    session = make_session(spark, {"spark.fleetpace.rowsPerTask": "400"})
    rows = [
        make_ping(
            str(bus),
            datetime(2023, 1, day) + timedelta(minutes=n),
            52.2 + n / 1000,
            21 + bus % 2,
            line=str(bus % 2),
        )
        for bus in range(buses)
        for day in (1, 2)
        for n in range(30)
    ]
    pings_df = make_df(session, rows, schemas.PINGS_SCHEMA)
    predictions, stages = run_with_stage_metrics(
        session,
        lambda: recognise_lines(
            build_track_fixes(pings_df), date(2023, 1, 2)
        ).collect(),
    )
    assert len(predictions) == buses and all(
        row.predicted_line == row.line for row in predictions
    )
    assert (
        max(stage.rows_read / stage.tasks for stage in stages if stage.rows_read) <= 400
    )
