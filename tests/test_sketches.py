"""Test that approximate aggregates stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetpace.analytics import charts, sketches
from fleetpace.operators.tracks import track_legs
from fleetpace.queries import fleet, reports
from fleetpace.sources.tables import load_table
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows


def group_and_sort_values(pairs):
    groups = defaultdict(list)
    for key, value in collect_rows(pairs):
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_rank_within(estimate, values, quantile, rank_error):
    min_rank = math.floor((quantile - rank_error) * len(values))
    max_rank = math.ceil((quantile + rank_error) * len(values)) + 1
    assert (
        values[max(min_rank, 1) - 1]
        <= estimate
        <= values[min(max_rank, len(values)) - 1]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_line_speed_quantiles(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    speeds = group_and_sort_values(
        track_legs(load_table(spark, data_dir, "pings")).select(
            "line", F.col("speed_mps") * 3.6
        )
    )
    estimates = fleet.approx_line_speed_quantiles(spark, data_dir).collect()
    assert {row.line: row.n for row in estimates} == {
        line: len(values) for line, values in speeds.items()
    }
    for row in estimates:
        for name, quantile in sketches.SPEED_QUANTILES.items():
            assert_rank_within(row[name], speeds[row.line], quantile, 0.005)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_whiskers_are_exact_given_approximate_quartiles(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    speeds = group_and_sort_values(
        charts.speeds_with_weather_band(
            load_table(spark, data_dir, "vehicle_reports")
        ).select("band", "avg_speed_kmph")
    )
    boxes = reports.approx_speed_box_by_band(spark, data_dir).collect()
    assert {box.band: box.n for box in boxes} == {
        band: len(values) for band, values in speeds.items()
    }
    for box in boxes:
        for estimate, quantile in [(box.q1, 0.25), (box.median, 0.5), (box.q3, 0.75)]:
            assert_rank_within(estimate, speeds[box.band], quantile, 0.001)
        iqr_margin = 1.5 * (box.q3 - box.q1)
        inliers = [
            speed
            for speed in speeds[box.band]
            if box.q1 - iqr_margin <= speed <= box.q3 + iqr_margin
        ]
        assert (box.whisker_lo, box.whisker_hi, box.n_outliers) == (
            inliers[0],
            inliers[-1],
            box.n - len(inliers),
        )


def test_small_fleets_are_counted_exactly_at_every_grain(spark, odd_dir):
    exact_counts_sql = """
        SELECT ['day_line', 'day', 'line', 'all'][grouping(service_day, line) + 1], service_day, line,
               count(*), count(DISTINCT vehicle_number)
        FROM pings WHERE vehicle_number IS NOT NULL GROUP BY CUBE (service_day, line)
    """
    with connect_duckdb(odd_dir) as connection:
        assert_same_rows(
            fleet.approx_active_vehicles(spark, odd_dir),
            connection.sql(exact_counts_sql).fetchall(),
        )


def test_large_fleet_estimates_use_bounded_sketches_and_ignore_duplicates(spark):
    pings = spark.range(300_000).selectExpr(
        "'2023010' || (id % 2 + 1) AS service_day",
        "'180' AS line",
        "string(id) AS vehicle_number",
    )
    summaries = sketches.vehicle_summaries(pings)
    assert summaries.agg(F.max(F.length("vehicles"))).first()[0] < 140_000
    estimates = sketches.active_vehicles(summaries).collect()
    assert [row.vehicles for row in estimates] == pytest.approx(
        [row.pings for row in estimates], rel=0.03
    )
    assert_same_rows(
        sketches.active_vehicles(
            sketches.vehicle_summaries(pings.unionAll(pings).repartition(3))
        ).drop("pings"),
        [row[:3] + row[4:] for row in estimates],
    )
