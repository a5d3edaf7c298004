"""Test the CLI end to end, from raw feed responses to exported records."""

import json
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetpace import schemas
from fleetpace.cli import main
from fleetpace.operators.feed import FEED_FIELD_NAMES
from fleetpace.queries.catalog import get_named_queries
from fleetpace.sources.warehouse import Warehouse
from tests.builders import NEW_YEARS_EVE, NEW_YEARS_EVE_PINGS, make_arrow_table, make_df
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "arguments", [["enrich"], ["analyse"], ["report"], ["enrich", "2022-12-31"]]
)
def test_daily_commands_require_valid_date(tmp_path, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--root", str(tmp_path)])
    assert exc_info.value.code == 2


def test_pipeline_runs_from_feed_to_export(spark, tmp_path, capsys):
    payload = json.dumps(
        {
            "result": [
                dict(zip(FEED_FIELD_NAMES.values(), row[2:]))
                for row in NEW_YEARS_EVE_PINGS
            ]
        }
    )
    pq.write_table(
        make_arrow_table(
            [(1, datetime(2022, 12, 31, 14), payload)], schemas.FEED_RESPONSES_SCHEMA
        ),
        tmp_path / "feed.parquet",
    )
    readings = [
        {
            "station": "12375",
            "observed_at": datetime(2022, 12, 31, hour),
            "coco": 1,
            "wind": "low",
        }
        for hour in (10, 11)
    ]
    pq.write_table(
        make_arrow_table(readings, schemas.STATION_OBSERVATIONS_SCHEMA),
        tmp_path / "stations.parquet",
    )
    root = tmp_path / "warehouse"

    def run_cli(*args):
        main([*map(str, args), "--root", str(root)])
        return capsys.readouterr().out

    run_cli("land", tmp_path / "feed.parquet")
    run_cli("extract-weather", tmp_path / "stations.parquet", "--now", "2023-01-01")
    run_cli("merge-weather", root / "weather/extracts/station=12375")
    run_cli("enrich", NEW_YEARS_EVE)
    run_cli("analyse", NEW_YEARS_EVE)
    run_cli("publish", NEW_YEARS_EVE)
    run_cli("export", NEW_YEARS_EVE, tmp_path / "export")

    assert "20221231_180_1000_1" in run_cli(
        "fetch", "veh_stats", NEW_YEARS_EVE, "--first", 1
    )
    assert "|11 " in run_cli("sql", "SELECT count(*) FROM bus_weather", NEW_YEARS_EVE)
    assert "report_line_speed_box" in run_cli("report", NEW_YEARS_EVE)
    files = (tmp_path / "export/store_table=line_stats").glob("part-*")
    speeds = {
        record["Lines"]: record["AvgSpeedLine_kmph"]
        for file in files
        for record in map(json.loads, file.read_text().splitlines())
    }
    assert float(speeds["180"]) == pytest.approx(16.738987) and speeds["N01"] == "None"


def test_refreshed_store_can_be_dumped_and_migrated(spark, tmp_path, capsys):
    source_dir, target_dir, cells_dir = (
        str(tmp_path / name) for name in ("source", "target", "cells")
    )
    Warehouse.at(spark, source_dir).pings.append(
        make_df(spark, NEW_YEARS_EVE_PINGS, schemas.PINGS_SCHEMA)
    )
    main(["refresh-yesterday", "--root", source_dir, "--now", "2022-12-31T23:10+00:00"])
    main(["dump", "--root", source_dir, "20221231_N", "--out", cells_dir])
    main(["migrate", "--root", target_dir, cells_dir])
    migrated_df = (
        Warehouse.at(spark, target_dir)
        .store.read_all()
        .select("store_table", "row_key")
    )
    assert_same_rows(
        migrated_df,
        [("veh_stats", "20221231_N01_1003_1"), ("line_stats", "20221231_N01")],
    )
    main(["fetch", "--cells", cells_dir, "line_stats", NEW_YEARS_EVE])
    assert "20221231_N01" in capsys.readouterr().out


def test_imported_csv_reports_can_be_charted(spark, tmp_path):
    lines_csv = tmp_path / "lines_20221231.csv"
    vehicles_csv = tmp_path / "vehicles_20221231.csv"
    lines_csv.write_text("AvgSpeedLine_mps,Lines\n4.0,02\n,18\n")
    vehicles_csv.write_text("Lines,coco,TotalDist_km,AvgSpeed_kmph\n02,1.0,30.0,15.0\n")
    root_args = ["--root", str(tmp_path / "warehouse")]
    main(
        [
            "import-reports",
            *root_args,
            "--lines",
            str(lines_csv),
            "--vehicles",
            str(vehicles_csv),
        ]
    )
    main(["report", *root_args, NEW_YEARS_EVE, "--out", str(tmp_path / "figures")])
    figures_df = spark.read.parquet(str(tmp_path / "figures")).filter(
        "measure IN ('median', 'mean_dist_km')"
    )
    assert_same_rows(
        figures_df.select("series", "amount"),
        [("all", 4.0), ("best", 15.0), ("all", 30.0), ("02", 30.0)],
    )


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(
        get_named_queries()
    )


def test_named_query_writes_all_rows(spark, odd_dir, tmp_path):
    main(
        ["query", "enrich_custom_distance", odd_dir, "--out", str(tmp_path / "result")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == spark.read.parquet(f"{odd_dir}/pings.parquet").count()
    )


def test_streaming_job_processes_input_directory(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(NEW_YEARS_EVE_PINGS, schemas.PINGS_SCHEMA),
        tmp_path / "inbox/first.parquet",
    )
    main(["stream", "positions", str(tmp_path / "job"), str(tmp_path / "inbox")])
    assert spark.read.parquet(str(tmp_path / "job/positions")).count() == 5
