"""Queries that publish the daily reports and compute charts and trends from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.analytics import charts, history, sketches
from fleetpace.operators.distributions import QUARTILES, exact_quantiles
from fleetpace.operators.segments import to_segments
from fleetpace.operators.statistics import vehicle_weather_stats
from fleetpace.plans import reporting
from fleetpace.queries.staging import report_folders, create_staged_warehouse
from fleetpace.session import run_concurrently, materialize
from fleetpace.sources.tables import load_all_pings, load_table


def _load_vehicle_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return create_staged_warehouse(
        spark, data_dir, "vehicle_reports"
    ).vehicle_reports.read()


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily line and vehicle CSV reports and return the line reports."""
    warehouse = create_staged_warehouse(spark, data_dir)
    segments = to_segments(load_all_pings(spark, data_dir))
    days = reporting.write_reports(
        warehouse, segments, load_table(spark, data_dir, "weather_hours")
    )
    return warehouse.line_reports.read(days)


def import_report_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import external daily line and vehicle CSV reports and return the union of the imported tables."""
    warehouse = create_staged_warehouse(spark, data_dir)
    staging_actions = (
        partial(report_folders, spark, data_dir, table)
        for table in ("line_reports", "vehicle_reports")
    )
    reporting.import_reports(warehouse, *run_concurrently(spark, *staging_actions))
    vehicle_reports = warehouse.vehicle_reports.read().select(
        F.lit("vehicle").alias("report"), "*"
    )
    line_reports = warehouse.line_reports.read().withColumn("report", F.lit("line"))
    return vehicle_reports.unionByName(line_reports, allowMissingColumns=True)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all daily chart and ranking data from the line and vehicle CSV reports."""
    warehouse = create_staged_warehouse(
        spark, data_dir, "line_reports", "vehicle_reports"
    )
    if (
        days := warehouse.line_reports.partitions()
        + warehouse.vehicle_reports.partitions()
    ):
        return reporting.report_figures(warehouse, days)
    return charts.all_figures(
        warehouse.line_reports.read(), warehouse.vehicle_reports.read()
    )


def report_line_speed_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily box plot statistics for line speed."""
    return charts.line_speed_box(
        create_staged_warehouse(spark, data_dir, "line_reports").line_reports.read()
    )


def report_speed_box_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily box plot statistics for vehicle speed per weather band (best, average and worst)."""
    return charts.speed_box_by_band(_load_vehicle_reports(spark, data_dir))


def report_distance_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily box plot statistics for vehicle distance."""
    return charts.distance_box(_load_vehicle_reports(spark, data_dir))


def report_speed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a vehicle speed histogram per day and weather band."""
    return charts.speed_histograms(_load_vehicle_reports(spark, data_dir))


def report_top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten lines by mean distance per report row."""
    return charts.top_lines(_load_vehicle_reports(spark, data_dir))


def report_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that are outliers in the speed box plots."""
    return charts.speed_outliers(load_table(spark, data_dir, "vehicle_reports"))


def report_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that are outliers in the distance box plots."""
    return charts.distance_outliers(load_table(spark, data_dir, "vehicle_reports"))


def report_line_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that are outliers in the line speed box plots."""
    return charts.line_speed_outliers(load_table(spark, data_dir, "line_reports"))


def report_from_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily speed quartiles per weather band directly from raw pings and weather data."""
    segments = to_segments(load_all_pings(spark, data_dir))
    vehicle_stats = vehicle_weather_stats(
        segments, load_table(spark, data_dir, "weather_hours"), "coco"
    )
    speeds = materialize(
        charts.speeds_with_weather_band(vehicle_stats).select(
            "service_day", "band", "avg_speed_kmph"
        )
    )
    return exact_quantiles(speeds, ["service_day", "band"], "avg_speed_kmph", QUARTILES)


def approx_speed_box_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plots of vehicle speed per weather band over all days, with approximate quartiles."""
    return sketches.overall_speed_box(load_table(spark, data_dir, "vehicle_reports"))


def distance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distance, time and speed by week, line and weather band, with subtotals."""
    return history.distance_rollup(load_table(spark, data_dir, "vehicle_reports"))


def line_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's daily speed with its previous week and flag sudden slowdowns."""
    return history.line_speed_trend(load_table(spark, data_dir, "line_reports"))


def slowest_vehicles_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each line's three slowest vehicles over the whole report history."""
    return history.slowest_vehicles(load_table(spark, data_dir, "vehicle_reports"))
