"""Tests for batch job output, preservation of existing data and failure recovery."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from fleetpace import layouts, schemas
from fleetpace.functions.clock import timestamp_literal
from fleetpace.plans.analysis import analyse
from fleetpace.plans.enrichment import enrich
from fleetpace.plans.landing import clean_archive, ingest_responses
from fleetpace.plans.refresh import (
    refresh,
    refresh_weather,
    refresh_yesterday,
    find_stale_days,
)
from fleetpace.plans.reporting import report_figures, write_reports
from fleetpace.plans.weather import extract_weather, merge_extracts
from fleetpace.sources.folders import ManagedDirectory
from tests.builders import (
    NEW_YEARS_EVE,
    NEW_YEARS_EVE_PINGS,
    NEW_YEARS_EVE_WEATHER,
    with_read_counter,
    make_df,
    make_ping,
)
from tests.comparison import assert_same_rows, collect_rows

RUN_AT = datetime(2023, 1, 1, 0, 11)
EXPECTED_ROW_COUNTS = {
    "veh_stats": 6,
    "line_stats": 3,
    "bus_weather_stats": 7,
    "bus_weather_wind_stats": 7,
    "bus_weather_line_stats": 4,
}


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.pings.append(
        make_df(spark, NEW_YEARS_EVE_PINGS, schemas.PINGS_SCHEMA).coalesce(1)
    )
    warehouse.weather.add(
        make_df(spark, NEW_YEARS_EVE_WEATHER, schemas.WEATHER_HOURS_SCHEMA)
    )
    return warehouse


def count_rows_by_table(warehouse):
    return dict(collect_rows(warehouse.store.read_all().groupBy("store_table").count()))


def list_partition_files(root_dir, day):
    return sorted(Path(root_dir).rglob(f"*={day}/*"))


@pytest.mark.parametrize("job", [enrich, analyse, refresh, report_figures])
def test_daily_jobs_require_at_least_one_day(warehouse, job):
    with pytest.raises(ValueError, match="at least one day"):
        job(warehouse, [])


def test_reruns_preserve_main_dataset_and_write_separate_backups(stocked, caplog):
    first_run = enrich(stocked, [NEW_YEARS_EVE], RUN_AT)
    main_files = list_partition_files(stocked.segments.path, NEW_YEARS_EVE)
    assert (first_run.rows, first_run.main_days, first_run.backup_days) == (
        14,
        [NEW_YEARS_EVE],
        [],
    )
    assert "backup" not in caplog.text

    reruns = [enrich(stocked, [NEW_YEARS_EVE], RUN_AT) for _ in range(2)]
    assert list_partition_files(stocked.segments.path, NEW_YEARS_EVE) == main_files
    assert_same_rows(
        stocked.segment_backups.read().groupBy("run_stamp").count(),
        [(run.run_stamp, 14) for run in reruns],
    )
    assert all(run.run_stamp in caplog.text for run in reruns)


def test_slower_concurrent_run_writes_to_backup(spark, stocked, monkeypatch):
    original_publish = ManagedDirectory.publish

    def publish_after_concurrent_run(*args):
        monkeypatch.undo()
        stocked.pings.append(
            make_df(
                spark,
                [make_ping("late", datetime(2022, 12, 31, 20))],
                schemas.PINGS_SCHEMA,
            )
        )
        assert enrich(stocked, [NEW_YEARS_EVE]).main_days == [NEW_YEARS_EVE]
        return original_publish(*args)

    monkeypatch.setattr(ManagedDirectory, "publish", publish_after_concurrent_run)
    assert enrich(stocked, [NEW_YEARS_EVE]).backup_days == [NEW_YEARS_EVE]
    assert (
        stocked.segments.read().count(),
        stocked.segment_backups.read().count(),
    ) == (15, 14)


def test_archive_is_decoded_once_when_groups_are_split(
    splitting_spark, stocked, monkeypatch
):
    pings_df, read_counter = with_read_counter(
        make_df(splitting_spark, NEW_YEARS_EVE_PINGS * 4, schemas.PINGS_SCHEMA)
    )
    monkeypatch.setattr(stocked.pings, "read", lambda days: pings_df)
    assert enrich(stocked, [NEW_YEARS_EVE]).rows == read_counter.value == 56


def test_each_report_is_read_once_for_all_figures(spark, warehouse, monkeypatch):
    rows = [
        (NEW_YEARS_EVE, "18", str(number), "1", 1.0, 10.0, 1.0, 10.0)
        for number in range(5)
    ]
    reports_df, read_counter = with_read_counter(
        make_df(spark, rows, schemas.VEHICLE_REPORTS_SCHEMA)
    )
    monkeypatch.setattr(warehouse.vehicle_reports, "read", lambda days: reports_df)
    assert (
        report_figures(warehouse, [NEW_YEARS_EVE]).count() > 0
        and read_counter.value == 5
    )


def test_enrichment_writes_nothing_for_days_without_pings(stocked):
    Path(stocked.pings.path, "service_day=20230101").mkdir()
    empty_run = enrich(stocked, ["20230101", "20230102"])
    early_cutoff_run = enrich(
        stocked,
        [NEW_YEARS_EVE],
        landed_before=timestamp_literal(datetime(2022, 12, 31)),
    )
    assert (empty_run.rows, early_cutoff_run.rows, stocked.segments.partitions()) == (
        0,
        0,
        [],
    )


def test_analysis_can_be_rerun_after_failure_between_tables(stocked, monkeypatch):
    enrich(stocked, [NEW_YEARS_EVE])
    original_upsert = stocked.store.upsert

    def fail_on_line_stats(layout, *args):
        if layout is layouts.LINE_STATS:
            raise InterruptedError
        original_upsert(layout, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stocked.store, "upsert", fail_on_line_stats)
        analyse(stocked, [NEW_YEARS_EVE], RUN_AT)
    analyse(stocked, [NEW_YEARS_EVE], RUN_AT)

    records_df = stocked.store.read_all()
    assert count_rows_by_table(stocked) == EXPECTED_ROW_COUNTS
    provenance = [
        ("2023-01-01T00:11:00", stocked.segments.partition_path(NEW_YEARS_EVE))
    ]
    assert (
        collect_rows(records_df.select("analysis_date", "bus_data_source").distinct())
        == provenance
    )
    row_keys = {key for (key,) in collect_rows(records_df.select("row_key"))}
    assert row_keys >= {
        "20221231_18_7.0_1002_1",
        "20221231_N01_None_1003_1",
        "20221231_180_1001_02_low",
        "20221231_180_0",
    }


def test_missing_wind_column_skips_only_wind_table(spark, warehouse, caplog):
    warehouse.pings.append(make_df(spark, NEW_YEARS_EVE_PINGS, schemas.PINGS_SCHEMA))
    year_dir = Path(warehouse.weather.partition_path("2022"))
    year_dir.mkdir(parents=True)
    (year_dir / "2022.csv").write_text(
        "date,hour,prcp,coco\n2022-12-31,10,0.0,2.0\n2022-12-31,11,0.4,7.0\n2022-12-31,13,,\n"
    )
    refresh(warehouse)
    assert count_rows_by_table(warehouse) == {
        name: count for name, count in EXPECTED_ROW_COUNTS.items() if "wind" not in name
    }
    assert "no wind column" in caplog.text


def test_refresh_rebuilds_only_days_with_new_files_and_recovers_from_failure(
    spark, stocked, tmp_path, monkeypatch
):
    stocked.pings.append(
        make_df(
            spark, [make_ping("7", datetime(2022, 12, 30, 8))], schemas.PINGS_SCHEMA
        )
    )
    assert refresh(stocked) == ["20221230", NEW_YEARS_EVE]
    assert refresh(stocked) == []
    files_before = list_partition_files(tmp_path, NEW_YEARS_EVE)

    stocked.pings.append(
        make_df(
            spark,
            [make_ping("7", datetime(2022, 12, 30, 9), lat=52.3)],
            schemas.PINGS_SCHEMA,
        )
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(stocked.store, "replace_days", None)
        refresh(stocked)
    assert refresh(stocked) == ["20221230"]
    assert list_partition_files(tmp_path, NEW_YEARS_EVE) == files_before
    assert_same_rows(
        stocked.store.read(layouts.VEH_STATS, ["20221230"]).select("avg_speed_kmph"),
        [(11.119493,)],
    )


def test_scheduled_run_excludes_late_arriving_pings_and_drops_stale_records(
    spark, stocked
):
    late_ping = make_ping(
        "late",
        datetime(2022, 12, 31, 10),
        line="N99",
        landed_at=datetime(2023, 1, 1, 0, 10),
    )
    stocked.pings.append(make_df(spark, [late_ping], schemas.PINGS_SCHEMA))
    refresh(stocked)
    assert count_rows_by_table(stocked) == {
        name: count + 1 for name, count in EXPECTED_ROW_COUNTS.items()
    }

    assert (
        refresh_yesterday(stocked, datetime(2022, 12, 31, 23, 10, tzinfo=UTC))
        == NEW_YEARS_EVE
    )
    assert count_rows_by_table(stocked) == EXPECTED_ROW_COUNTS
    assert find_stale_days(stocked) == [NEW_YEARS_EVE]

    refresh_yesterday(stocked, datetime(2022, 12, 31, 23, 11, tzinfo=UTC))
    assert find_stale_days(stocked) == []


def test_revised_weather_recomputes_only_weather_tables_for_affected_days(
    spark, stocked, tmp_path, monkeypatch
):
    stale_timestamp_ping = make_ping(
        "8", datetime(2022, 12, 29, 8), ping_time="2019-12-31 11:30:00"
    )
    stocked.pings.append(
        make_df(
            spark,
            [make_ping("7", datetime(2022, 12, 30, 11)), stale_timestamp_ping],
            schemas.PINGS_SCHEMA,
        )
    )
    refresh(stocked)

    def list_unaffected_files():
        patterns = (
            "*=20221230/*",
            "segments/**/*.avro",
            "veh_stats/*/*",
            "line_stats/*/*",
        )
        return sorted(file for pattern in patterns for file in tmp_path.rglob(pattern))

    def merge_revision():
        rows = [
            {
                **NEW_YEARS_EVE_WEATHER[1],
                "obs_hour": h,
                "coco": 3.0,
                "extracted_at": RUN_AT,
            }
            for h in (11, 23)
        ]
        merge_extracts(stocked, make_df(spark, rows, schemas.WEATHER_EXTRACTS_SCHEMA))

    files_before = list_unaffected_files()
    merge_revision()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(stocked.store, "replace_days", None)
        refresh_weather(stocked)
    assert refresh_weather(stocked) == ["20221229", NEW_YEARS_EVE]
    weather_codes_df = (
        stocked.store.read(layouts.BUS_WEATHER_STATS).select("coco").distinct()
    )
    assert_same_rows(weather_codes_df, [(2.0,), (3.0,), (None,)])
    assert list_unaffected_files() == files_before

    merge_revision()
    assert refresh_weather(stocked) == []


def test_republishing_overwrites_reports(stocked):
    enrich(stocked, [NEW_YEARS_EVE])
    for _ in range(2):
        write_reports(
            stocked,
            stocked.segments.read(),
            stocked.weather.read_for_days([NEW_YEARS_EVE]),
        )
    assert (
        stocked.line_reports.read().count(),
        stocked.vehicle_reports.read().count(),
    ) == (3, 7)
    ranking_df = report_figures(stocked, [NEW_YEARS_EVE]).filter(
        "figure = 'report_top_lines'"
    )
    assert_same_rows(
        ranking_df.select("item_no", "series", "amount"),
        [(1, "18", 3.891822), (2, "180", 3.089228)],
    )


def test_ingest_responses_is_idempotent(spark, warehouse):
    # Synthetic feed responses, two of them deliberately corrupted.
    valid_json = json.dumps(
        {
            "result": [
                None,
                {"Lines": "18", "Lon": 21, "Lat": "52.2", "Brigade": 1, "time": "x"},
            ]
        }
    )
    payloads = [
        valid_json,
        valid_json,
        valid_json[:-1],
        f"{valid_json} trailing",
        '{"result": "refused"}',
        '{"result": []}',
    ]
    responses_df = make_df(
        spark,
        [(n, datetime(2023, 1, 4, 6), payload) for n, payload in enumerate(payloads)],
        schemas.FEED_RESPONSES_SCHEMA,
    )
    ingest_responses(warehouse, responses_df.filter("response_id % 2 = 0"))
    ingest_responses(warehouse, responses_df.union(responses_df))

    ingested_df = warehouse.pings.read().select(
        "response_id", "item_no", *schemas.REPORT_COLUMNS
    )
    assert_same_rows(
        ingested_df,
        [
            (response_id, 1, "18", None, None, None, None, 21.0)
            for response_id in (0, 1)
        ],
    )
    assert_same_rows(
        warehouse.feed_quarantine.read().select("response_id", "item_no", "reason"),
        [
            (0, 0, "not_an_object"),
            (1, 0, "not_an_object"),
            (2, None, "broken"),
            (3, None, "broken"),
            (4, None, "refused"),
        ],
    )


def test_clean_archive_is_idempotent(spark, odd_dir, tmp_path):
    first_clean, first_quarantine = clean_archive(
        spark.read.parquet(f"{odd_dir}/pings.parquet"), str(tmp_path / "once")
    )
    second_clean, second_quarantine = clean_archive(
        first_clean.read().drop("verdict"), str(tmp_path / "twice")
    )
    assert not first_quarantine.read().isEmpty() and second_quarantine.read().isEmpty()
    assert_same_rows(second_clean.read(), first_clean.read())


def test_new_weather_extract_overwrites_previous_extract(spark, warehouse):
    rows = [
        {"station": station, "observed_at": datetime(2023, 1, day, 5)}
        for station in ("12375", "1")
        for day in (2, 9, 11)
    ]
    observations_df = make_df(spark, rows, schemas.STATION_OBSERVATIONS_SCHEMA)
    extract_weather(warehouse, observations_df, "12375", datetime(2023, 1, 3))
    extract_df = extract_weather(
        warehouse, observations_df, "12375", datetime(2023, 1, 10)
    )
    assert_same_rows(
        extract_df.select("obs_date", "obs_hour"),
        [(date(2023, 1, 9), 5), (date(2023, 1, 11), 5)],
    )
    (csv_file,) = Path(warehouse.weather_extracts.path).rglob("*.csv")
    assert csv_file.read_text().startswith("obs_date,obs_hour,temp_c,")
    assert extract_weather(
        warehouse, observations_df, "12375", datetime(2024, 1, 1)
    ).isEmpty()


def test_merge_extracts_is_order_independent_and_idempotent(spark, stocked):
    def make_extract(day, coco):
        rows = [
            {
                "extracted_at": datetime(2023, 1, day),
                "obs_date": date(2022, 12, 31),
                "obs_hour": h,
                "coco": coco,
            }
            for h in (11, 24)
        ]
        return make_df(spark, rows, schemas.WEATHER_EXTRACTS_SCHEMA)

    for day, coco in [(2, None), (1, 9.0), (2, None)]:
        merge_extracts(stocked, make_extract(day, coco))
    merged_df = stocked.weather.read().select("obs_hour", "coco", "wind")
    assert_same_rows(merged_df, [(10, 2.0, "low"), (11, None, None), (13, None, None)])
    assert_same_rows(
        stocked.weather_rejects.read().select("coco", "reason"),
        [(None, "bad_hour"), (9.0, "bad_hour")],
    )
