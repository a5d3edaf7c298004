"""Check on synthetic pings that enrichment keeps shuffle and I/O volume low and preserves coordinates exactly."""

import random
from datetime import datetime, timedelta

import pytest

from fleetpace import schemas
from fleetpace.functions.clock import timestamp_literal
from fleetpace.plans.enrichment import day_segments, enrich
from fleetpace.queries.daily import enrich_rerun_backup
from fleetpace.sources.warehouse import Warehouse
from tests.builders import make_df, make_ping, make_session
from tests.comparison import assert_same_rows
from tests.odd_tables import write_tables
from tests.work import run_with_stage_metrics

DAY, MORNING = "20230102", datetime(2023, 1, 2, 6)


def test_enrichment_shuffles_and_writes_few_bytes_per_ping(spark, tmp_path):
    session = make_session(spark, {"spark.fleetpace.rowsPerTask": "20000"})
    rng = random.Random(0)
    rows = [
        make_ping(
            str(bus),
            MORNING + timedelta(minutes=n),
            *(round(rng.gauss(centre, 0.002), 6) for centre in (52.2, 21.0))
        )
        for n in range(100)
        for bus in range(500)
    ]
    warehouse = Warehouse.at(session, str(tmp_path))
    warehouse.pings.append(make_df(session, rows, schemas.PINGS_SCHEMA).coalesce(1))
    split_size = session.conf.get("spark.sql.files.maxPartitionBytes")
    run, stages = run_with_stage_metrics(session, lambda: enrich(warehouse, [DAY]))
    assert (
        run.rows == len(rows)
        and session.conf.get("spark.sql.files.maxPartitionBytes") == split_size
    )
    assert sum(
        stage.bytes_shuffled + stage.bytes_written for stage in stages
    ) < 65 * len(rows)


def test_enrichment_preserves_coordinates_at_any_precision(spark, warehouse):
    values = [
        52.2,
        52.1234567,
        52.12345678,
        21.100000381469727,
        0.0,
        -0.0,
        None,
        -33.5,
        999.0,
        1e300,
        5e-324,
        1e-7,
    ]
    rows = [
        make_ping("1", MORNING + timedelta(minutes=n), value, value)
        for n, value in enumerate(values)
    ]
    warehouse.pings.append(make_df(spark, rows, schemas.PINGS_SCHEMA))
    enrich(warehouse, [DAY])
    actual = (
        warehouse.segments.read()
        .orderBy("ping_time")
        .select("lat", "lon", "prev_lat", "prev_lon")
        .collect()
    )
    expected = [
        (value, value, prev_value, prev_value)
        for value, prev_value in zip(values, [None, *values])
    ]
    assert repr(list(map(tuple, actual))) == repr(expected)


def test_archive_is_decoded_and_counted_once_across_three_runs(spark, tmp_path):
    rows = [
        make_ping(str(bus), MORNING + timedelta(days=day))
        for day in range(11)
        for bus in range(3)
    ]
    write_tables(tmp_path, {"pings": rows})
    datasets, stages = run_with_stage_metrics(
        spark, lambda: enrich_rerun_backup(spark, str(tmp_path)).collect()
    )
    # One scan each to write, decode and count the archive, plus two per run: pair the pings and read back the output.
    assert sum(stage.rows_scanned for stage in stages) == (3 + 3 * 2) * len(rows)
    runs = [(1, "main", 3), (2, "backup", 3), (3, "backup", 3)]
    days = sorted({row["service_day"] for row in rows})
    assert sorted(row[:4] for row in datasets) == [
        (day, *run) for day in days for run in runs
    ]


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_run_on_shared_decoded_pings_matches_standalone_run(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    cutoff = timestamp_literal(MORNING + timedelta(hours=1))
    rows = [
        make_ping(
            bus,
            MORNING + timedelta(minutes=n),
            52 + n / 100,
            landed_at=MORNING + timedelta(hours=n % 2),
        )
        for bus, count in [("1", 12), (None, 9), ("", 3)]
        for n in range(count)
    ]
    rows += [
        *rows[:2],
        make_ping("2", MORNING, None, ping_time="noon", line=None),
        make_ping("2", MORNING, landed_at=None),
    ]
    rows += [make_ping("2", MORNING, service_day="20230101")]
    standalone, shared = (
        Warehouse.at(spark, str(tmp_path / name)) for name in ("alone", "shared")
    )
    for warehouse in (standalone, shared):
        warehouse.pings.append(make_df(spark, rows, schemas.PINGS_SCHEMA))

    enrich(standalone, [DAY], landed_before=cutoff)
    with day_segments(shared, ["20230101", DAY], keep_landing_times=True) as decoded:
        assert (
            enrich(
                shared,
                ["20230101"],
                landed_before=timestamp_literal(MORNING),
                decoded=decoded,
            ).rows
            == 0
        )
        assert enrich(shared, [DAY], landed_before=cutoff, decoded=decoded).rows == 16
    assert_same_rows(shared.segments.read(), standalone.segments.read())
