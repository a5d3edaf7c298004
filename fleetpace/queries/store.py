"""Queries that read, validate, migrate and load the record store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.analytics import store_checks
from fleetpace.functions.measures import finite_or_null
from fleetpace.functions.text import parse_cell_number
from fleetpace.layouts import BUS_WEATHER_STATS, VEH_STATS, Layout
from fleetpace.operators import records
from fleetpace.operators.statistics import VEHICLE_KEY
from fleetpace.plans import store_transfer
from fleetpace.queries.staging import ANALYSIS_RUN_AT
from fleetpace.session import run_concurrently, materialize, make_scratch_path
from fleetpace.sources.record_store import RecordStore
from fleetpace.sources.tables import load_table

LOOKUP_DAY = "20221231"
LOOKUP_PREFIXES = (
    "202212",
    "20221231_18",
    "20221231_18_",
    "20221231_N",
    "20221231_n",
    "2021",
)

VEHICLE_FIRST_LAYOUT = Layout(
    name="veh_history",
    key=("VehicleNumber", "Date", "Lines", "Brigade"),
    families={
        **dict.fromkeys(("vehiclenumber", "date", "lines", "brigade"), "k"),
        **dict.fromkeys(("totaldist_km", "totaltime_h", "avgspeed_kmph"), "m"),
        **dict.fromkeys(("analysisdate", "busdatasource"), "p"),
    },
)


def _load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stored_cells")


def _load_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_transfer.build_report_records(
        load_table(spark, data_dir, "vehicle_reports"), ANALYSIS_RUN_AT
    )


def fetch_day_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the vehicle records for ``LOOKUP_DAY`` by row key prefix, with values as raw strings."""
    return records.fetch_records(_load_cells(spark, data_dir), VEH_STATS, LOOKUP_DAY)


def preview_day_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three vehicle records for ``LOOKUP_DAY`` in row key order."""
    return records.preview_records(fetch_day_records(spark, data_dir))


def scan_key_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all store tables for multiple row key prefixes at once."""
    return records.scan_prefixes(_load_cells(spark, data_dir), LOOKUP_PREFIXES)


def export_day_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every table's records for ``LOOKUP_DAY`` as JSON Lines and return the exported fields."""
    path = make_scratch_path(spark, "export")
    store_transfer.export_json(_load_cells(spark, data_dir), LOOKUP_DAY, path)
    return store_transfer.read_json_export(spark, path)


def migrate_store_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all stored string cells to typed tables."""
    store = RecordStore(spark, make_scratch_path(spark, "store"))
    store_transfer.migrate_cells(_load_cells(spark, data_dir), store)
    measures = ("dist_km", "avg_dist_line_km AS avg_dist_km", "time_h", "speed_kmph")
    return store.read_all().selectExpr(
        *records.RECORD_KEY, *VEHICLE_KEY, "coco", "wind", "rain", *measures
    )


def records_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vehicle reports as string cells for a bulk load and return the cells with numeric values parsed."""
    cells = store_transfer.write_bulk_load(
        _load_report_records(spark, data_dir),
        BUS_WEATHER_STATS,
        make_scratch_path(spark, "cells"),
    )
    numeric_value = F.when(
        F.col("cell_name").startswith("stats:"), parse_cell_number("cell_value")
    )
    return cells.withColumn("number_value", numeric_value).selectExpr(
        "row_key",
        "cell_name",
        "IF(number_value IS NULL, cell_value, NULL) AS text_value",
        "number_value",
    )


def upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vehicle reports into the stored weather statistics and return the outcome for each row key."""
    store = RecordStore(spark, make_scratch_path(spark, "store"))

    def seed_target_table() -> DataFrame:
        store_transfer.migrate_table(
            _load_cells(spark, data_dir), store, BUS_WEATHER_STATS
        )
        return materialize(
            store.read(BUS_WEATHER_STATS).select(
                "row_key", F.lit(True).alias("existed")
            )
        )

    existing_keys, batch = run_concurrently(
        spark,
        seed_target_table,
        lambda: materialize(_load_report_records(spark, data_dir)),
    )
    store.upsert(BUS_WEATHER_STATS, batch)

    outcome = (
        F.when(F.isnull("loaded"), "kept")
        .when(F.col("existed"), "updated")
        .otherwise("inserted")
    )
    measures = (
        finite_or_null(name).alias(name)
        for name in ("total_dist_km", "total_time_h", "avg_speed_kmph")
    )
    return (
        store.read(BUS_WEATHER_STATS)
        .join(existing_keys, "row_key", "left")
        .join(batch.select("row_key", F.lit(True).alias("loaded")), "row_key", "left")
        .select("row_key", outcome.alias("outcome"), *measures)
    )


def rekey_custom_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the vehicle statistics with a vehicle-first row key, so one prefix scan returns a vehicle's history."""
    rekeyed_df, _ = store_transfer.copy_with_layout(
        _load_cells(spark, data_dir),
        VEH_STATS,
        VEHICLE_FIRST_LAYOUT,
        make_scratch_path(spark, "rekeyed"),
    )
    return rekeyed_df


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored records that are incomplete or inconsistent with their row key."""
    return store_checks.audit_records(_load_cells(spark, data_dir))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored line totals with vehicle records to find days left inconsistent by an interrupted run."""
    return store_checks.reconcile_lines(_load_cells(spark, data_dir))
