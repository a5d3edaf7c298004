"""Helpers that stage the input tables in the file layouts the jobs expect."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, SparkSession

from fleetpace.session import run_concurrently, make_scratch_path
from fleetpace.sources.folders import Location
from fleetpace.sources.foreign_csv import REPORT_HEADERS
from fleetpace.sources.formats import CSV
from fleetpace.sources.tables import load_table
from fleetpace.sources.warehouse import Warehouse

# Fixed analysis run timestamp for records written by the named queries.
ANALYSIS_RUN_AT = datetime(2023, 1, 4, 0, 11)
PING_TABLES = ("pings", "drifted_pings")


def stage_tables(
    warehouse: Warehouse, data_dir: str, *tables: str, where: Column | str = "true"
) -> None:
    """Add input tables to the warehouse: pings as daily Avro files, weather and reports as CSV."""
    writers = {
        "pings": warehouse.pings.append,
        "drifted_pings": warehouse.pings.append,
        "weather_hours": warehouse.weather.add,
        "line_reports": warehouse.line_reports.append,
        "vehicle_reports": warehouse.vehicle_reports.append,
    }

    def write_sequentially(names: list[str]) -> None:
        for name in names:
            writers[name](load_table(warehouse.spark, data_dir, name).filter(where))

    # Both ping tables share an output directory, which does not support concurrent writers.
    table_groups = [
        [name for name in tables if name in PING_TABLES],
        *([name] for name in tables if name not in PING_TABLES),
    ]
    run_concurrently(
        warehouse.spark, *(partial(write_sequentially, names) for names in table_groups)
    )


def create_staged_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a warehouse in the shared directory and stage the given input tables in it."""
    warehouse = Warehouse.at(spark, make_scratch_path(spark, "warehouse"))
    stage_tables(warehouse, data_dir, *tables)
    return warehouse


def report_folders(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Stage a report table as external CSVs with record store headers and return the daily partition paths."""
    root = make_scratch_path(spark, table)
    renamed_reports = (
        load_table(spark, data_dir, table)
        .withColumnsRenamed(REPORT_HEADERS)
        .hint("rebalance", "report_day")
    )
    CSV.writer(renamed_reports).partitionBy("report_day").save(root)
    return [partition_dir.path for partition_dir in Location(spark, root).data_files()]
