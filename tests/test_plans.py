"""Test physical plans for the shuffle, broadcast and pushdown behaviour needed at scale."""

import contextlib
import io

import pytest

from fleetpace.operators.segments import to_segments
from fleetpace.operators.tracks import track_legs
from fleetpace.queries import fleet, reports, statistics, store
from fleetpace.sources.tables import load_table
from tests.builders import make_session


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize("operator", [to_segments, track_legs])
def test_segments_and_legs_use_one_shuffle_one_sort_and_no_python_udfs(
    spark, sample_dir, operator
):
    plan = get_query_plan(operator(load_table(spark, sample_dir, "pings")))
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_weather_statistics_reuse_segment_partitioning(spark, sample_dir):
    plan = get_query_plan(statistics.bus_weather_rain_stats(spark, sample_dir))
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert sum("vehicle_number" in shuffle for shuffle in shuffles) == 1
    assert "BroadcastHashJoin" in plan


def test_weather_above_size_limit_is_not_broadcast(spark, sample_dir):
    session = make_session(
        spark,
        {
            "spark.fleetpace.maxBroadcastBytes": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    assert "Broadcast" not in get_query_plan(
        statistics.segment_weather_join(session, sample_dir)
    )


def test_track_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(fleet.reporting_gaps(spark, sample_dir), "formatted")
    assert (
        "GreaterThanOrEqual(lat,51.0)" in plan and "IsNotNull(vehicle_number)" in plan
    )
    assert "landed_at" not in plan and "service_day" not in plan


@pytest.mark.parametrize("query", [store.fetch_day_records, store.scan_key_prefixes])
def test_key_prefix_filters_are_pushed_down(spark, sample_dir, query):
    assert "StringStartsWith(row_key,202212" in get_query_plan(
        query(spark, sample_dir), "formatted"
    )


def test_rankings_apply_partial_group_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(reports.slowest_vehicles_per_line(spark, sample_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
