"""Tests for end-to-end queries with no single SQL equivalent: they generate directory names or allow several results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetpace.layouts import LAYOUTS
from fleetpace.plans import refresh
from fleetpace.queries import daily, live, statistics
from fleetpace.queries.catalog import load_expected_sql
from fleetpace.sources.record_store import RecordStore
from tests.builders import NEW_YEARS_EVE_PINGS, NEW_YEARS_EVE_WEATHER
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows, rows_match
from tests.odd_tables import write_tables

MEASURES = {
    "line_stats": "total_dist_line_km, total_time_line_h, avg_speed_line_kmph",
    "bus_weather_line_stats": "total_dist_line_km, avg_time_line_h, avg_speed_line_kmph",
}


def get_stats_by_row_key(conn, tables=LAYOUTS):
    """Map each (table, row key) to the distance, time and speed of every statistics row with that key."""
    stats_by_key = defaultdict(list)
    for table in tables:
        columns = MEASURES.get(table, "total_dist_km, total_time_h, avg_speed_kmph")
        for key, *measures in (
            conn.sql(load_expected_sql(table)).select(f"row_key, {columns}").fetchall()
        ):
            stats_by_key[table, key].append(measures)
    return dict(stats_by_key)


def replace_view(conn, name, relation):
    relation.create(f"new_{name}")
    conn.table(f"new_{name}").create_view(name)


@pytest.fixture(scope="module")
def new_years_eve_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("new-years-eve")
    write_tables(
        data_dir, {"pings": NEW_YEARS_EVE_PINGS, "weather_hours": NEW_YEARS_EVE_WEATHER}
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_analysis_upserts_by_row_key_and_preserves_other_records(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as conn:
        stored = conn.sql(load_expected_sql("migrate_store_to_tables"))
        existing_rows = stored.select(
            "store_table, row_key, dist_km, time_h, speed_kmph"
        ).fetchall()
        computed_stats = get_stats_by_row_key(conn)

    # When different labels collide on the same row key, any one of their rows may be stored.
    candidates_by_key = {
        (table, key): [measures] for table, key, *measures in existing_rows
    } | computed_stats
    records = collect_rows(daily.analyse_days(spark, data_dir))
    assert sorted(record[:2] for record in records) == sorted(candidates_by_key)
    for table, key, was_written, *measures, analysis_date, source in records:
        assert any(
            rows_match(measures, candidate)
            for candidate in candidates_by_key[table, key]
        )
        assert was_written == ((table, key) in computed_stats)
        assert not was_written or (analysis_date, source[-8:]) == (
            "2023-01-04T00:11:00",
            key[:8],
        )


def test_each_rerun_includes_only_pings_landed_before_its_cutoff(spark, odd_dir):
    expected, seen_days = [], set()
    with connect_duckdb(odd_dir) as conn:
        for run_no, delay in enumerate(
            ["1 day 10 minutes", "1 day 70 minutes", "100 years"], start=1
        ):
            for table in ("pings", "drifted_pings"):
                pings = conn.read_parquet(f"{odd_dir}/{table}.parquet")
                pings.filter(
                    f"landed_at < strptime(service_day, '%Y%m%d') + INTERVAL '{delay}'"
                ).create_view(table)
            segments = conn.sql(load_expected_sql("enrich_days"))
            for day, *totals in segments.aggregate(
                "service_day, count(*), sum(delta_dist_m) / 1000, sum(delta_time_s) / 3600"
            ).fetchall():
                expected.append(
                    (day, run_no, "backup" if day in seen_days else "main", *totals)
                )
                seen_days.add(day)

    datasets_df = daily.enrich_rerun_backup(spark, odd_dir)
    assert ("20230103", 2, "main", 1, None, None) in expected
    assert_same_rows(datasets_df.drop("dataset_name"), expected)
    assert datasets_df.select("dataset_name").distinct().count() == len(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_refreshed_weather_tables_match_full_recompute_on_merged_weather(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    weather_tables = [name for name in LAYOUTS if "weather" in name]
    with connect_duckdb(data_dir) as conn:
        stats_before = get_stats_by_row_key(conn, weather_tables)
        replace_view(
            conn, "weather_hours", conn.sql(load_expected_sql("merge_weather_extracts"))
        )
        stats_after = get_stats_by_row_key(conn, weather_tables)

    records = collect_rows(daily.refresh_revised_weather(spark, data_dir))
    assert sorted(record[:2] for record in records) == sorted(
        stats_before | stats_after
    )
    for *key, outcome, dist_before_km, dist_km, time_h, speed_kmph in records:
        old_rows, new_rows = stats_before.get(tuple(key)), stats_after.get(tuple(key))
        assert outcome == (
            "added" if not old_rows else "removed" if not new_rows else "kept"
        )
        assert any(
            rows_match([dist_before_km], row[:1]) for row in old_rows or [[None]]
        )
        assert any(
            rows_match([dist_km, time_h, speed_kmph], row)
            for row in new_rows or [[None] * 3]
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_live_feed_exports_match_batch_statistics(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as conn:
        landed_pings = conn.sql(load_expected_sql("land_feed_responses"))
        replace_view(
            conn, "pings", landed_pings.select("*, NULL::TIMESTAMP AS landed_at")
        )
        replace_view(conn, "drifted_pings", conn.table("drifted_pings").limit(0))
        replace_view(
            conn, "weather_hours", conn.sql(load_expected_sql("weather_extract"))
        )
        candidates_by_key = get_stats_by_row_key(conn)

    records = collect_rows(live.feed_to_export(spark, data_dir))
    assert sorted(record[:2] for record in records) == sorted(candidates_by_key)
    for table, key, day, *measures in records:
        assert day == key[:8] and any(
            rows_match(measures, candidate)
            for candidate in candidates_by_key[table, key]
        )


def test_refreshed_totals_are_read_only_from_store(
    spark, new_years_eve_dir, monkeypatch
):
    monkeypatch.setattr(refresh, "analyse", lambda *args, **kwargs: None)
    totals_df = daily.refresh_previous_day(spark, new_years_eve_dir).select(
        "line", "segments", "total_dist_line_km"
    )
    assert_same_rows(totals_df, [("18", 4, None), ("180", 9, None), ("N01", 1, None)])


@pytest.mark.parametrize("table", LAYOUTS)
def test_statistics_are_upserted_into_populated_store(
    spark, new_years_eve_dir, tmp_path, table
):
    store = RecordStore(spark, str(tmp_path))
    layout = LAYOUTS[table]
    query = getattr(statistics, table)
    with connect_duckdb(new_years_eve_dir) as conn:
        expected = [
            (key, *measures)
            for (_, key), (measures,) in get_stats_by_row_key(conn, [table]).items()
        ]
    existing_df = spark.range(1).select(
        F.explode(F.lit([expected[0][0], "20221231_other"])).alias("row_key")
    )
    store.upsert(
        layout, store.read(layout).unionByName(existing_df, allowMissingColumns=True)
    )

    query(spark, new_years_eve_dir, store)
    records_df = store.read_all([layout])
    measures = records_df.select("row_key", "dist_km", "time_h", "speed_kmph")
    assert_same_rows(measures, [*expected, ("20221231_other", None, None, None)])
    ((source_path,),) = collect_rows(
        records_df.select("bus_data_source").dropna().distinct()
    )
    assert spark.read.parquet(source_path).count() == len(NEW_YEARS_EVE_PINGS)
