"""Test that stuck tracker detection keeps task sizes bounded. All reports are synthetic."""

from datetime import datetime, timedelta

import pytest

from fleetpace import schemas
from fleetpace.operators.skew import MAX_GROUP_ROWS, ROWS_PER_TASK
from fleetpace.streaming import alerts
from fleetpace.streaming.alerts import StuckTrackers
from tests.builders import make_df, make_ping, make_session
from tests.comparison import assert_same_rows
from tests.work import run_with_stage_metrics

DAY = "20230101"


def at(seconds):
    return datetime(2023, 1, 1, 8) + timedelta(seconds=seconds)


def deliver(job, pings):
    batch_df = job.transform(make_df(job.spark, pings, schemas.PINGS_SCHEMA))
    return run_with_stage_metrics(job.spark, lambda: job.write_batch(batch_df, 0))[1]


def make_fleet_pings(n_vehicles):
    return [
        make_ping(str(vehicle), at(60 * minute))
        for vehicle in range(n_vehicles)
        for minute in range(50)
    ]


@pytest.mark.parametrize("vehicles", [100, 400])
def test_batch_ranking_uses_one_shuffle_and_bounded_tasks(spark, tmp_path, vehicles):
    job = StuckTrackers(make_session(spark, {ROWS_PER_TASK: "1000"}), str(tmp_path))
    pings = make_fleet_pings(vehicles)
    large_stages = [
        stage for stage in deliver(job, pings) if stage.rows_read >= len(pings)
    ]
    (ranking_stage,) = [stage for stage in large_stages if not stage.bytes_written]
    assert ranking_stage.rows_read / ranking_stage.tasks <= 1000
    assert job.landings.read().count() == len(pings)


def test_hourly_partitions_are_written_in_bounded_tasks(spark, tmp_path, monkeypatch):
    session = make_session(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )
    original_advisory_size = session.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    monkeypatch.setattr(alerts, "_WRITE_TASK_BYTES", 16 * 1024)
    (write_stage,) = [
        stage
        for stage in deliver(
            StuckTrackers(session, str(tmp_path)), make_fleet_pings(200)
        )
        if stage.bytes_written
    ]
    assert write_stage.tasks > 1
    assert (
        session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == original_advisory_size
    )


@pytest.mark.parametrize("copies", [1, 1000])
def test_hot_report_key_is_pruned_before_ranking(spark, tmp_path, monkeypatch, copies):
    job = StuckTrackers(make_session(spark, {MAX_GROUP_ROWS: "100"}), str(tmp_path))
    ranked_row_counts = []
    first_landings = alerts._first_landings

    def first_landings_spy(landings_df):
        ranked_row_counts.append(landings_df.count())
        return first_landings(landings_df)

    monkeypatch.setattr(alerts, "_first_landings", first_landings_spy)
    deliver(
        job,
        make_fleet_pings(4)
        + [make_ping("stuck", at(0), landed_at=at(n // copies)) for n in range(6000)],
    )
    assert ranked_row_counts == [200 + 5]
    assert_same_rows(job.read(), [(DAY, "stuck", str(at(0)), at(0), at(4))])


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_handles_duplicates_nulls_and_malformed_timestamps_across_batches(
    request, tmp_path, session
):
    job = StuckTrackers(request.getfixturevalue(session), str(tmp_path))
    reports = [
        ("1", str(at(0))),
        ("1", "noon"),
        ("", ""),
        (None, str(at(0))),
        ("2", None),
    ]

    def make_landings(*seconds):
        return [
            make_ping(vehicle, at(0), ping_time=ping_time, landed_at=at(n))
            for vehicle, ping_time in reports
            for n in seconds
        ]

    pings_with_nulls = [
        make_ping("3", at(0), landed_at=time)
        for time in (None, None, at(1), at(2), at(3), at(4))
    ]
    for batch in [
        [],
        [make_ping(None, at(0))],
        make_landings(1, 1, 2, 3),
        make_landings(3, 4, 4, 5, 6) + pings_with_nulls,
        make_landings(6, 7),
    ]:
        deliver(job, batch)
    expected = [(DAY, *report, at(1), at(5)) for report in reports[:3]] + [
        (DAY, "3", str(at(0)), None, at(4))
    ]
    assert_same_rows(job.read(), expected)
    assert job.landings.read().count() == 4 * 5
