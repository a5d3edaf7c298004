"""Test file formats, partitioned tables and the record store."""

import math
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetpace import schemas
from fleetpace.layouts import LINE_STATS
from fleetpace.session import get_shared_dir
from fleetpace.sources.foreign_csv import read_weather_csv
from fleetpace.sources.formats import AVRO
from fleetpace.sources.partitioned import PartitionedTable
from tests.builders import make_df, make_ping
from tests.comparison import assert_same_rows, collect_rows
from tests.odd_tables import EDGE_CASE_LABELS

KEYED_SCHEMA = "key string, value int, day string"


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "table"), KEYED_SCHEMA, ["day"]
    )
    partitioned_table.append(
        make_df(
            spark,
            [("a", 1, "01"), ("b", 1, "02"), ("c", 1, "02"), (None, 1, "02")],
            KEYED_SCHEMA,
        )
    )
    return partitioned_table


def test_upsert_overwrites_matching_keys_and_preserves_other_partitions(spark, table):
    original_files = sorted(Path(table.partition_path("01")).iterdir())
    for _ in range(2):
        table.upsert(
            make_df(
                spark,
                [("b", None, "02"), (None, 2, "02"), ("d", 2, "03")],
                KEYED_SCHEMA,
            ),
            ["key"],
        )
    assert_same_rows(
        table.read(),
        [
            ("a", 1, "01"),
            ("b", None, "02"),
            ("c", 1, "02"),
            (None, 2, "02"),
            ("d", 2, "03"),
        ],
    )
    assert sorted(Path(table.partition_path("01")).iterdir()) == original_files
    assert not list(Path(table.path, "_staging").iterdir())


def test_upsert_recovers_from_interrupted_overwrite_without_data_loss(
    spark, table, monkeypatch
):
    def truncate_partition_and_fail(df):
        spark.createDataFrame([], "key string, value int").write.mode(
            "overwrite"
        ).parquet(table.partition_path("02"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "overwrite", truncate_partition_and_fail)
        table.upsert(make_df(spark, [("b", 2, "02")], KEYED_SCHEMA), ["key"])
    assert table.read(["02"]).isEmpty()

    table.upsert(make_df(spark, [("c", 3, "02")], KEYED_SCHEMA), ["key"])
    table.upsert(make_df(spark, [("a", 4, "01")], KEYED_SCHEMA), ["key"])
    assert_same_rows(
        table.read(), [("a", 4, "01"), ("b", 2, "02"), ("c", 3, "02"), (None, 1, "02")]
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, table):
    uncommitted_df = make_df(spark, [("z", 9)], "key string, value int")
    uncommitted_df.write.parquet(
        f"{table.path}/_temporary/0/task_202301010000_0001_m_000000/day=03"
    )
    table.append(make_df(spark, [("z", 9, "03")], KEYED_SCHEMA))
    assert_same_rows(table.read(["03"]), [("z", 9, "03")])


def test_partition_values_support_special_characters(spark, table):
    partition = "../50% a:b*"
    for value in (1, 2):
        table.upsert(make_df(spark, [("z", value, partition)], KEYED_SCHEMA), ["key"])
    assert table.partitions() == [partition, "01", "02"]
    assert_same_rows(table.read([partition]), [("z", 2, partition)])


def test_replace_clears_partition_with_no_new_rows(spark, table):
    table.replace(make_df(spark, [("z", 9, "01")], KEYED_SCHEMA), ["01", "02"])
    assert_same_rows(table.read(), [("z", 9, "01")])


def test_archive_handles_schema_drift_in_longitude_type_and_field_order(
    spark, warehouse
):
    time = datetime(2022, 12, 31, 8)
    warehouse.pings.append(
        make_df(spark, [make_ping("plain", time, lon=21.01)], schemas.PINGS_SCHEMA)
    )
    drifted_pings = [
        make_ping("float", time, lon={"member0": 21.01}),
        make_ping("int", time, lon={"member1": 21}),
        make_ping("none", time, lon={}),
    ]
    warehouse.pings.append(make_df(spark, drifted_pings, schemas.DRIFTED_PINGS_SCHEMA))
    raw_feed_df = make_df(
        spark, [(22, "extra", "feed")], "Lon int, Note string, VehicleNumber string"
    )
    raw_feed_df.write.format(AVRO.source).save(f"{warehouse.pings.path}/20230101")

    assert warehouse.pings.days() == ["20221231", "20230101"]
    assert sorted(
        collect_rows(
            warehouse.pings.read().select("vehicle_number", "service_day", "lon")
        )
    ) == [
        ("feed", "20230101", 22.0),
        ("float", "20221231", 21.010000228881836),
        ("int", "20221231", 21.0),
        ("none", "20221231", None),
        ("plain", "20221231", 21.01),
    ]


def test_csv_report_round_trips_edge_case_labels_and_numbers(spark, warehouse):
    rows = [
        ("20221231", label, None) for label in [*EDGE_CASE_LABELS, "02", "a\r\nb", '""']
    ]
    rows += [
        ("20221231", "18", speed) for speed in (math.nan, math.inf, -math.inf, 1 / 3)
    ]
    warehouse.line_reports.append(make_df(spark, rows, schemas.LINE_REPORTS_SCHEMA))
    assert_same_rows(warehouse.line_reports.read(), rows)


def test_weather_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "download.csv").write_text(
        "Wind,date,hour,note,temp,coco\nlow,2022-12-31,7,x,-1.5,\n"
    )
    weather = read_weather_csv(spark, str(tmp_path / "download.csv"))
    assert weather.first().asDict() == {
        "obs_date": date(2022, 12, 31),
        "obs_hour": 7,
        "temp_c": -1.5,
        "coco": None,
        "wind": "low",
    }


def test_prefix_scans_are_literal(spark, warehouse):
    keys = [
        "20221231_18",
        "20221231_18_x",
        "20221231_180",
        "20221230_18",
        "2022",
        "other",
    ]
    records = warehouse.store.read(LINE_STATS).unionByName(
        make_df(spark, zip(keys), "row_key string"), allowMissingColumns=True
    )
    warehouse.store.upsert(LINE_STATS, records)
    for prefix in ["20221231_18", "20221231_18_", "2022", "o", "", "2021"]:
        assert_same_rows(
            warehouse.store.scan(LINE_STATS, prefix).select("row_key"),
            [(key,) for key in keys if key.startswith(prefix)],
        )
    assert all(
        "key_day=20221230" in path
        for path in warehouse.store.scan(LINE_STATS, "20221230").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_stub)
