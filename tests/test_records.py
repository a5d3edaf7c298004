"""Test row keys, cells, layouts and exports."""

import json
from datetime import datetime

import pytest

from fleetpace import schemas
from fleetpace.layouts import LINE_STATS, VEH_STATS, Layout
from fleetpace.operators import records
from fleetpace.plans.store_transfer import (
    copy_with_layout,
    dump_cells,
    export_json,
    migrate_cells,
    read_json_export,
)
from fleetpace.sources.record_store import RecordStore
from fleetpace.sources.tables import load_table
from tests.builders import make_df
from tests.comparison import assert_same_rows


def make_cells(spark, *cells):
    """Build a DataFrame of cells with write timestamps increasing in argument order."""
    return make_df(
        spark,
        [(*cell, datetime(2023, 1, 1, 0, minute)) for minute, cell in enumerate(cells)],
        schemas.STORED_CELLS_SCHEMA,
    )


def test_layout_defines_row_key_and_column_families(spark):
    layout = Layout(
        "depots", ("Depot", "Lines"), {"depot": "k", "LINES": "k", "buses": "m"}
    )
    keyed_df = records.with_row_key(
        make_df(spark, [(None, "R_1", 7.0)], "line string, Depot string, buses double"),
        layout,
    )
    cells = [("k:Lines", "None"), ("k:Depot", "R_1"), ("m:buses", "7.0")]
    assert_same_rows(
        records.to_cells(keyed_df, layout), [("R_1_None", *cell) for cell in cells]
    )


def test_to_cells_rejects_column_without_family(spark):
    with pytest.raises(ValueError, match="colour"):
        records.to_cells(
            make_df(spark, [("key", "red")], "row_key string, colour string"), VEH_STATS
        )


def test_fetch_returns_latest_version_and_no_rows_for_unknown_prefix(spark):
    cells = make_cells(
        spark,
        ("line_stats", "20221231_18", "id:Lines", "old"),
        ("line_stats", "20221231_18", "id:Lines", "None"),
    )
    assert_same_rows(
        records.fetch_records(cells, LINE_STATS, "202212").select(
            "line", "service_day"
        ),
        [("None", None)],
    )
    assert records.fetch_records(cells, LINE_STATS, "2022123__").isEmpty()


def test_export_writes_json_lines_and_overwrites_previous_export(spark, tmp_path):
    cells = make_cells(
        spark,
        ("veh_stats", "1_a", "id:Lines", "gone"),
        ("line_stats", "2_b", "stats:Lines", 'Ż"'),
        ("line_stats", "2_b", "id:Lines", "loses"),
        ("line_stats", "2_b", "id:Date", ""),
    )
    for prefix in ("1", "2"):
        export_json(cells, prefix, str(tmp_path))
    lines = [
        line
        for file in tmp_path.glob("*/part-*")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {"row_key": "2_b", "Date": "", "Lines": 'Ż"'}
    ]
    assert read_json_export(spark, str(tmp_path)).count() == 2


def test_copy_reports_skipped_cells(spark, tmp_path, caplog):
    cells = make_cells(
        spark,
        ("line_stats", "a", "id:Lines", "18"),
        ("line_stats", "a", "id:Date", "20221231"),
        ("line_stats", "b", "id:Lines", "18"),
        ("line_stats", "c", "id:Date", "20221231"),
    )
    copied_df, skipped_df = copy_with_layout(
        cells, LINE_STATS, Layout("by_line", ("Lines",), {"lines": "k"}), str(tmp_path)
    )
    assert_same_rows(copied_df, [("18", "id:Lines", "a", "k:Lines", "18")])
    assert_same_rows(
        skipped_df.select("old_key", "left_out"),
        [("a", "unmapped_cell"), ("b", "key_taken"), ("c", "incomplete_key")],
    )
    assert "1 cell(s) of 1 record(s): key_taken" in caplog.text


def test_typed_tables_round_trip_through_cells(spark, sample_dir, tmp_path):
    source_store, target_store = (
        RecordStore(spark, str(tmp_path / name)) for name in ("original", "copy")
    )
    migrate_cells(load_table(spark, sample_dir, "stored_cells"), source_store)
    migrate_cells(dump_cells(source_store), target_store)
    assert_same_rows(
        target_store.read_all().replace("None", None), source_store.read_all()
    )


def test_migration_preserves_cells_not_in_table_schema(spark, tmp_path):
    extra_cells = [
        ("id:Rain", "1"),
        ("stats:AvgDistLine_km", "4e-05"),
        ("note", "checked"),
    ]
    versions = [("id:Rain", "0"), ("id:Lines", "18"), *extra_cells]
    store = RecordStore(spark, str(tmp_path))
    migrate_cells(
        make_cells(spark, *(("line_stats", "20221231_18", *cell) for cell in versions)),
        store,
    )
    assert_same_rows(
        store.read_all().select("line", "rain", "avg_dist_line_km"), [("18", 1, 4e-05)]
    )
    dumped_df = dump_cells(store).select("cell_name", "cell_value")
    assert_same_rows(
        dumped_df.filter(~dumped_df.cell_name.isin(LINE_STATS.cell_names())),
        extra_cells,
    )
