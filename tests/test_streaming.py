"""Streaming jobs produce the same tables regardless of micro-batch boundaries, and when every batch is retried."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetpace import schemas
from fleetpace.operators.feed import FEED_FIELD_NAMES
from fleetpace.plans.store_transfer import dump_cells
from fleetpace.queries.catalog import load_expected_sql
from fleetpace.sources.tables import load_table
from fleetpace.streaming import statistics as live_statistics
from fleetpace.streaming.activity import LineActivity, WeatherExposure
from fleetpace.streaming.alerts import StuckTrackers
from fleetpace.streaming.feed import FeedLanding, FeedToExport
from fleetpace.streaming.positions import LatestPositions
from fleetpace.streaming.replay import ReplaySource
from fleetpace.streaming.segments import LiveSegments
from fleetpace.streaming.sessions import OPEN_PARTITION, VehicleSessions
from fleetpace.streaming.statistics import LiveVehicleStats
from tests.builders import (
    NEW_YEARS_EVE_PINGS,
    NEW_YEARS_EVE_WEATHER,
    make_arrow_table,
    with_read_counter,
    make_df,
    make_ping,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows

PINGS_INPUT = ("pings", "landed_at")
JOBS = {
    "stream_land_feed": (FeedLanding, [("feed_responses", "polled_at")]),
    "stream_segments": (LiveSegments, [PINGS_INPUT]),
    "stream_veh_stats": (LiveVehicleStats, [PINGS_INPUT]),
    "stream_latest_positions": (LatestPositions, [PINGS_INPUT]),
    "stream_line_activity": (LineActivity, [PINGS_INPUT]),
    "stream_weather_exposure": (
        WeatherExposure,
        [PINGS_INPUT, ("station_observations", "observed_at")],
    ),
    "stream_vehicle_sessions": (VehicleSessions, [PINGS_INPUT]),
    "stream_stuck_trackers": (StuckTrackers, [PINGS_INPUT]),
}
NUM_BATCHES = 3


def replay_with_failures(spark, name, data_dir, folder):
    """Replay a job's input, failing once per delivery after the batch is written but before Spark commits it."""
    job_class, tables = JOBS[name]

    class FailingJob(job_class):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

    sources = [
        ReplaySource(load_table(spark, data_dir, table), arrival_col, NUM_BATCHES)
        for table, arrival_col in tables
    ]
    for batch_index in range(NUM_BATCHES):
        for source in sources:
            source.deliver(batch_index)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            FailingJob(spark, folder).start(
                *(source.stream() for source in sources)
            ).awaitTermination()
        job_class(spark, folder).start(
            *(source.stream() for source in sources)
        ).awaitTermination()
    return job_class(spark, folder).read()


@pytest.fixture(scope="module")
def results(spark, odd_dir, tmp_path_factory):
    """Run all jobs concurrently, since a single small stream leaves most cores idle."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(
                replay_with_failures,
                spark,
                name,
                odd_dir,
                str(tmp_path_factory.mktemp(name)),
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_batch_retries_are_idempotent(results, odd_dir, name):
    assert_matches_sql(results[name].result(), load_expected_sql(name), odd_dir)


def append_to_file_stream(spark, input_dir, rows, schema):
    """Write the rows to a new Parquet file in ``input_dir`` and return a stream over that directory."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return spark.readStream.schema(schema).parquet(str(input_dir))


def at(seconds):
    return datetime(2023, 1, 1, 8) + timedelta(seconds=seconds)


def test_out_of_order_ping_merges_two_open_sessions(spark, tmp_path):
    job = VehicleSessions(spark, str(tmp_path / "job"))
    batches = [
        [
            make_ping("1", at(0)),
            make_ping("1", at(600), line="18"),
            make_ping("2", at(900), landed_at=at(900)),
        ]
    ]
    batches += [[make_ping("1", at(300), landed_at=at(900)), make_ping("2", at(1501))]]
    for batch in batches:
        job.start(
            append_to_file_stream(
                spark, tmp_path / "inbox", batch, schemas.PINGS_SCHEMA
            )
        ).awaitTermination()
    assert_same_rows(
        job.sessions.read(["1"]).drop("closed_by"), [("1", at(0), at(600), 3, 2)]
    )
    assert_same_rows(
        job.sessions.read([OPEN_PARTITION]).select("vehicle_number", "first_time"),
        [("2", at(900)), ("2", at(1501))],
    )


def test_window_counts_accumulate_across_batches(spark, tmp_path):
    job = LineActivity(spark, str(tmp_path / "job"))
    future_dated_ping = make_ping("3", at(10), ping_time="2042-01-01 00:00:00")
    delayed_pings = [
        make_ping(vehicle, at(299), landed_at=at(899)) for vehicle in ("2", "4", None)
    ]
    for batch in [
        [make_ping("1", at(0)), make_ping("2", at(5)), future_dated_ping],
        [make_ping("5", at(899), landed_at=at(899))],
        delayed_pings,
    ]:
        job.start(
            append_to_file_stream(
                spark, tmp_path / "inbox", batch, schemas.PINGS_SCHEMA
            )
        ).awaitTermination()
    expected = [(at(-300), 5, 3), (at(0), 5, 3), (at(300), 1, 1), (at(600), 1, 1)]
    assert_same_rows(job.read().drop("line"), expected)


def test_late_pings_update_stats_but_not_emitted_segments(spark, tmp_path):
    segments_job = LiveSegments(spark, str(tmp_path / "a"))
    stats_job = LiveVehicleStats(spark, str(tmp_path / "b"))
    late_ping = make_ping("1", at(3700), lat=52.3, landed_at=at(9000))
    for batch in [
        [make_ping("1", at(0)), make_ping("1", at(7300))],
        [late_ping, make_ping("1", at(10_800))],
    ]:
        stream = append_to_file_stream(
            spark, tmp_path / "inbox", batch, schemas.PINGS_SCHEMA
        )
        for query in [segments_job.start(stream), stats_job.start(stream)]:
            query.awaitTermination()
    assert_same_rows(
        segments_job.read().select("delta_time_s", "delta_dist_m"),
        [(None, None), (7300, 0.0), (3500, 0.0)],
    )
    assert_same_rows(
        stats_job.read().select("segments", "total_dist_km", "total_time_h"),
        [(4, 22.238985, 3.0)],
    )


def test_weather_arriving_days_late_is_applied(spark, tmp_path):
    job = WeatherExposure(spark, str(tmp_path / "job"))
    reading = {"station": "12375", "observed_at": at(0), "prcp": 1.0, "coco": 8.0}
    for pings, readings in [
        ([make_ping("1", at(5)), make_ping("1", at(86400 * 3))], []),
        ([], [reading]),
    ]:
        weather_stream = append_to_file_stream(
            spark, tmp_path / "weather", readings, schemas.STATION_OBSERVATIONS_SCHEMA
        )
        job.start(
            append_to_file_stream(
                spark, tmp_path / "pings", pings, schemas.PINGS_SCHEMA
            ),
            weather_stream,
        ).awaitTermination()
    exposure_df = job.read().select("hour_start", "has_weather", "coco", "rain")
    assert_same_rows(
        exposure_df, [(at(0), True, 8.0, 1), (at(86400 * 3), False, None, 0)]
    )


def test_late_ping_recomputes_one_vehicle_hour_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    job = LiveVehicleStats(spark, str(tmp_path / "job"))
    original_hour_summaries = live_statistics.hour_summaries
    recomputed = []
    initial_pings = [
        make_ping(str(vehicle), at(1800 * step))
        for vehicle in range(20)
        for step in range(6)
    ]
    job.run(
        append_to_file_stream(
            spark, tmp_path / "inbox", initial_pings, schemas.PINGS_SCHEMA
        )
    )
    files_before = set(tmp_path.glob("job/*/*/*.parquet"))

    def spy_hour_summaries(pings_df):
        recomputed.extend(collect_rows(pings_df.select("vehicle_number", "ping_time")))
        return original_hour_summaries(pings_df)

    monkeypatch.setattr(live_statistics, "hour_summaries", spy_hour_summaries)
    job.run(
        append_to_file_stream(
            spark,
            tmp_path / "inbox",
            [make_ping("7", at(3700), lat=52.3)],
            schemas.PINGS_SCHEMA,
        )
    )
    assert sorted(recomputed) == [("7", at(3600)), ("7", at(3700)), ("7", at(5400))]
    rewritten_partitions = {
        file.parent for file in files_before - set(tmp_path.glob("job/*/*/*.parquet"))
    }
    assert sorted(partition.parent.name for partition in rewritten_partitions) == [
        "hours",
        "stats",
    ]
    assert_same_rows(
        job.read().groupBy("segments", "total_dist_km").count(),
        [(6, 0.0, 19), (7, 22.238985, 1)],
    )


def test_file_compaction_recovers_from_interrupted_write(spark, tmp_path, monkeypatch):
    job = StuckTrackers(spark, str(tmp_path / "job"))
    day_hour = "20230101_9"
    existing_rows = [
        ("20230101", str(vehicle), str(at(0)), day_hour, at(60 * poll))
        for vehicle in range(5)
        for poll in range(4)
    ]
    writer = make_df(spark, existing_rows, job.landings.schema).write.option(
        "maxRecordsPerFile", 1
    )
    writer.partitionBy("day_hour").parquet(job.landings.path)
    stream = append_to_file_stream(
        spark,
        tmp_path / "inbox",
        [make_ping("3", at(0), landed_at=at(240))],
        schemas.PINGS_SCHEMA,
    )

    def failing_overwrite(df):
        df.limit(0).drop("day_hour").write.mode("overwrite").parquet(
            job.landings.partition_path(day_hour)
        )
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(job.landings, "overwrite", failing_overwrite)
        job.run(stream)
    job.run(stream)
    assert collect_rows(job.read()) == [("20230101", "3", str(at(0)), at(0), at(240))]
    assert (
        job.landings.read().count() == 21 and len(job.landings.read().inputFiles()) <= 5
    )


def test_hourly_partition_file_count_stays_constant_across_batches(spark, tmp_path):
    job = StuckTrackers(spark, str(tmp_path / "job"))
    file_counts = []
    for batch_id in range(3):
        row = ("20230101", "3", str(at(0)), "20230101_9", at(60 * batch_id))
        job.write_batch(make_df(spark, [row], job.landings.schema), batch_id)
        file_counts.append(len(job.landings.read().inputFiles()))
    assert file_counts == [1, 1, 1] and job.landings.read().count() == 3


def test_reports_updates_dropped_by_watermark(spark, tmp_path, caplog):
    job = LineActivity(spark, str(tmp_path / "job"))
    batches = [[make_ping("1", at(seconds))] for seconds in (7200, 7260, 0)]
    assert [
        job.run(
            append_to_file_stream(spark, tmp_path / "inbox", rows, schemas.PINGS_SCHEMA)
        )
        for rows in batches
    ] == [0, 0, 2]
    assert "2 window update(s) are not counted" in caplog.text


@pytest.mark.parametrize("deliveries", [2, 10])
def test_replay_delivers_equal_batches_with_constant_scan_count(spark, deliveries):
    pings = [make_ping("1", at(second)) for second in range(99)] + [
        make_ping("1", datetime(2042, 1, 1))
    ]
    pings_df, read_counter = with_read_counter(
        make_df(spark, pings, schemas.PINGS_SCHEMA)
    )
    source = ReplaySource(pings_df, "landed_at", deliveries)
    batch_sizes = []
    for batch_index in range(deliveries):
        source.deliver(batch_index)
        batch_sizes.append(spark.read.parquet(f"{source.inbox}/{batch_index}").count())
    assert batch_sizes == [
        100 // deliveries
    ] * deliveries and read_counter.value == 3 * len(pings)


def test_late_and_duplicate_responses_are_exported_exactly_once(
    spark, tmp_path, monkeypatch
):
    def make_response(poll_id, polled_at, pings):
        return (
            poll_id,
            polled_at,
            json.dumps(
                {
                    "result": [
                        dict(zip(FEED_FIELD_NAMES.values(), row[2:])) for row in pings
                    ]
                }
            ),
        )

    job = FeedToExport(spark, str(tmp_path / "buses"))
    new_years_eve = datetime(2022, 12, 31, 14)
    job.warehouse.weather.add(
        make_df(spark, NEW_YEARS_EVE_WEATHER, schemas.WEATHER_HOURS_SCHEMA)
    )
    early = make_response(1, new_years_eve, NEW_YEARS_EVE_PINGS[::2])
    late = make_response(3, new_years_eve, NEW_YEARS_EVE_PINGS[1::2])
    next_day = make_response(2, at(0), NEW_YEARS_EVE_PINGS[:1])
    job.run(
        append_to_file_stream(
            spark, tmp_path / "inbox", [early, next_day], schemas.FEED_RESPONSES_SCHEMA
        )
    )
    stream = append_to_file_stream(
        spark, tmp_path / "inbox", [early, late, late], schemas.FEED_RESPONSES_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.warehouse.store, "replace_days", None)
        job.run(stream)
    job.run(stream)

    line_stats_df = (
        job.read().filter("store_table = 'line_stats'").select("row_key", "speed_kmph")
    )
    expected = [
        ("20221231_180", 16.738987),
        ("20221231_18", 12.231442),
        ("20221231_N01", None),
        ("20230101_180", None),
    ]
    assert_same_rows(line_stats_df, expected)
    assert all(
        "key_day=20221231" in file
        for file in dump_cells(job.warehouse.store, "20221231").inputFiles()
    )
