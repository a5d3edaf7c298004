"""Tests for importing legacy archives and reports produced by an external tool."""

import gzip
from math import nan

import pytest
from pyspark.sql import functions as F

from fleetpace import layouts, schemas
from fleetpace.operators.segments import to_segments
from fleetpace.plans.analysis import analyse
from fleetpace.plans.reporting import import_reports
from fleetpace.plans.takeover import import_archive
from fleetpace.sources.formats import AVRO
from fleetpace.sources.legacy_archive import SEGMENT_FIELDS
from tests.builders import NEW_YEARS_EVE, NEW_YEARS_EVE_PINGS, make_df, make_session
from tests.comparison import assert_same_rows


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path.parent)


def test_imported_legacy_archive_can_be_analysed(spark, warehouse, tmp_path):
    warsaw_spark = make_session(spark, {"spark.sql.session.timeZone": "Europe/Warsaw"})
    legacy_dir = tmp_path / "old one"
    segments_df = to_segments(
        make_df(warsaw_spark, NEW_YEARS_EVE_PINGS, schemas.PINGS_SCHEMA)
    ).drop("service_day")
    timestamp_ltz_df = segments_df.withColumns(
        {name: F.col(name).cast("timestamp") for name in ("ping_time", "prev_time")}
    )
    uppercase_df = segments_df.select(
        *(
            F.col(column).alias(name.upper())
            for column, name in reversed(SEGMENT_FIELDS.items())
        )
    )
    legacy_df = timestamp_ltz_df.withColumnsRenamed(SEGMENT_FIELDS)
    datasets = {
        NEW_YEARS_EVE: legacy_df,
        "20221230": uppercase_df,
        "backup/20221229": legacy_df,
    }
    for name, df in datasets.items():
        AVRO.writer(df).save(f"{legacy_dir}/segments/{name}.avro")
    write(
        legacy_dir / "weather/2022/2022.csv",
        "Date,Hour,PRCP,coco\n2022-12-31,11,0.4,7\n2022-12-31,11,0.4,7\n",
    )
    mtimes_before = {file: file.stat().st_mtime_ns for file in legacy_dir.rglob("*")}

    for _ in range(2):
        days = import_archive(
            warehouse,
            f"{legacy_dir}/segments",
            f"{legacy_dir}/weather",
            "Europe/Warsaw",
        )
    assert days == warehouse.segments.partitions() == ["20221230", NEW_YEARS_EVE]
    for day in days:
        assert_same_rows(
            warehouse.segments.read([day]).drop("service_day"), segments_df
        )
    assert_same_rows(
        warehouse.weather.read().select("obs_hour", "prcp", "coco"),
        [(11, 0.4, 7.0)] * 2,
    )
    assert {
        file: file.stat().st_mtime_ns for file in legacy_dir.rglob("*")
    } == mtimes_before

    analyse(warehouse, [NEW_YEARS_EVE])
    row_keys_df = warehouse.store.read(layouts.BUS_WEATHER_LINE_STATS).select("row_key")
    assert_same_rows(row_keys_df, [("20221231_18_1",), ("20221231_180_1",)])


def test_report_import_maps_columns_by_header_and_overwrites_only_imported_days(
    warehouse, tmp_path
):
    earlier_dir = write(
        tmp_path / "lines 20221230" / "a.csv", "Lines,AvgSpeedLine_mps\nN01,1.5\n"
    )
    later_dir = write(
        tmp_path / "20221231" / "a.csv", "Lines,AvgSpeedLine_mps\noutdated,9\n"
    )
    assert import_reports(warehouse, [earlier_dir, later_dir], []) == [
        "20221230",
        NEW_YEARS_EVE,
    ]

    write(
        tmp_path / "20221231" / "a.csv",
        'note,avgspeedline_mps,LINES\nx,NaN,02\nx,0," ż,""b"" "\n',
    )
    write(
        tmp_path / "20221231" / "b.csv.gz",
        'Lines,AvgSpeedLine_mps\n"",\n,4e-05\n,4e-05\n',
    )
    for _ in range(2):
        import_reports(warehouse, [later_dir], [])
    imported_rows = [
        ("02", nan),
        (' ż,"b" ', 0.0),
        ("", None),
        (None, 4e-05),
        (None, 4e-05),
    ]
    expected = [
        ("20221230", "N01", 1.5),
        *((NEW_YEARS_EVE, *row) for row in imported_rows),
    ]
    assert_same_rows(warehouse.line_reports.read(), expected)


def test_report_missing_required_column_is_rejected_before_any_write(
    warehouse, tmp_path
):
    lines_dir = write(
        tmp_path / "lines_20221231" / "a.csv", "Lines,AvgSpeedLine_mps\n18,4\n"
    )
    vehicles_dir = write(
        tmp_path / "vehicles_20221231" / "a.csv", "Lines,coco,AvgSpeed_kmph\n18,1,15\n"
    )
    with pytest.raises(ValueError, match="lacks the column TotalDist_km"):
        import_reports(warehouse, [lines_dir], [vehicles_dir])
    assert warehouse.line_reports.partitions() == []
