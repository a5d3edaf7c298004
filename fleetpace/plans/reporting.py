"""Jobs that write the daily CSV reports and compute chart data from them."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.analytics.charts import all_figures
from fleetpace.days import day_in_name, require_days
from fleetpace.functions.measures import KMPH_PER_MPS
from fleetpace.operators.statistics import (
    aggregate_hourly_movement,
    line_stats,
    join_movement_weather,
    vehicle_stats,
)
from fleetpace.session import run_concurrently, materialize
from fleetpace.sources.foreign_csv import read_report_csvs
from fleetpace.sources.partitioned import collect_partition_values
from fleetpace.sources.warehouse import Warehouse

# Columns required by the charts, named as in the CSV headers of external tools.
_CHARTED_LINE_COLUMNS = ("AvgSpeedLine_mps",)
_CHARTED_VEHICLE_COLUMNS = ("Lines", "coco", "TotalDist_km", "AvgSpeed_kmph")


def write_reports(
    warehouse: Warehouse, segments: DataFrame, weather: DataFrame
) -> list[str]:
    """Overwrite the line and vehicle reports for every day in ``segments``, and return those days."""
    hourly = materialize(aggregate_hourly_movement(segments))
    days = collect_partition_values(hourly, "service_day")

    def write_line_reports() -> None:
        speed_mps = (F.col("avg_speed_line_kmph") / KMPH_PER_MPS).alias(
            "avg_speed_line_mps"
        )
        lines = line_stats(vehicle_stats(hourly)).select(
            F.col("service_day").alias("report_day"), "line", speed_mps
        )
        warehouse.line_reports.replace(lines, days)

    def write_vehicle_reports() -> None:
        vehicles = vehicle_stats(
            join_movement_weather(hourly, weather, ["coco"]), "coco"
        )
        warehouse.vehicle_reports.replace(
            vehicles.withColumnRenamed("service_day", "report_day"), days
        )

    run_concurrently(warehouse.spark, write_line_reports, write_vehicle_reports)
    return days


def import_reports(
    warehouse: Warehouse, line_paths: Sequence[str], vehicle_paths: Sequence[str]
) -> list[str]:
    """Import external CSV files or directories, overwriting the reports for the days in their names.

    Returns the imported days. Raises ``ValueError`` before writing anything if a column required by the charts is
    missing. Other missing columns are filled with nulls, and extra columns are ignored.
    """
    write_tasks = []
    for report_table, paths, required_columns in (
        (warehouse.line_reports, line_paths, _CHARTED_LINE_COLUMNS),
        (warehouse.vehicle_reports, vehicle_paths, _CHARTED_VEHICLE_COLUMNS),
    ):
        if days := list(map(day_in_name, paths)):
            df = read_report_csvs(
                warehouse.spark,
                sorted(set(paths)),
                report_table.schema,
                required_columns,
            )
            write_tasks.append(partial(report_table.replace, df, days))
    run_concurrently(warehouse.spark, *write_tasks)
    return sorted(set(map(day_in_name, [*line_paths, *vehicle_paths])))


def report_figures(warehouse: Warehouse, days: Iterable[str]) -> DataFrame:
    """Compute all chart data for one or more days from their line and vehicle CSV reports."""
    days = require_days(days)
    return all_figures(
        warehouse.line_reports.read(days), warehouse.vehicle_reports.read(days)
    )
