"""Queries that run the daily jobs end to end over files and return their stored output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.days import batch_days
from fleetpace.functions.clock import after_day_end, timestamp_literal
from fleetpace.functions.measures import finite_or_null, total_hours, total_km
from fleetpace.layouts import LINE_STATS, WEATHER_LAYOUTS
from fleetpace.operators.records import RECORD_KEY, literal_map, with_row_key
from fleetpace.operators.skew import null_safe_join
from fleetpace.operators.statistics import LINE_KEY
from fleetpace.plans.analysis import analyse
from fleetpace.plans.enrichment import day_segments, enrich
from fleetpace.plans.refresh import refresh, refresh_weather, refresh_yesterday
from fleetpace.plans.store_transfer import migrate_cells
from fleetpace.plans.weather import merge_extracts
from fleetpace.queries.staging import (
    ANALYSIS_RUN_AT,
    PING_TABLES,
    stage_tables,
    create_staged_warehouse,
)
from fleetpace.session import run_concurrently, materialize
from fleetpace.sources.tables import load_table
from fleetpace.sources.warehouse import Warehouse

# Start times, in minutes past midnight, of the first two hourly runs that process the previous day.
RERUN_MINUTES = (10, 70)
SCHEDULED_RUNS = (
    datetime(2022, 12, 31, 23, 10, tzinfo=UTC),
    datetime(2023, 1, 1, 22, 10, tzinfo=UTC),
)
BACKFILL_AT = datetime(2023, 1, 2, 0, 10)


def enrich_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each service day's ping files into a dataset of segments with distance, time and speed."""
    warehouse = create_staged_warehouse(spark, data_dir, *PING_TABLES)
    if days := warehouse.pings.days():
        enrich(warehouse, days)
    return warehouse.segments.read()


def enrich_rerun_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each day at 00:10, at 01:10 and after all files land, and return totals per main and backup dataset."""
    warehouse = create_staged_warehouse(spark, data_dir, *PING_TABLES)
    days = warehouse.pings.days()
    cutoffs = (
        [*(after_day_end("service_day", minutes) for minutes in RERUN_MINUTES), None]
        if days
        else []
    )

    # Main datasets are keyed by service day, and backups by run stamp.
    run_numbers = {}
    for day_batch in batch_days(days):
        with day_segments(warehouse, day_batch, keep_landing_times=True) as decoded:
            for run_no, cutoff in enumerate(cutoffs, start=1):
                run = enrich(
                    warehouse, day_batch, landed_before=cutoff, decoded=decoded
                )
                run_numbers |= dict.fromkeys([*run.main_days, run.run_stamp], run_no)

    datasets = (
        warehouse.segments.read()
        .unionByName(warehouse.segment_backups.read(), allowMissingColumns=True)
        .groupBy("service_day", "run_stamp")
        .agg(
            F.count("*").alias("segments"),
            total_km().alias("total_dist_km"),
            total_hours().alias("total_time_h"),
        )
        .withColumn(
            "written_to", F.when(F.isnull("run_stamp"), "main").otherwise("backup")
        )
    )
    return datasets.select(
        "service_day",
        literal_map(run_numbers)
        .cast("map<string, int>")[F.coalesce("run_stamp", "service_day")]
        .alias("run_no"),
        "written_to",
        "segments",
        "total_dist_km",
        "total_time_h",
        F.expr(
            "concat_ws('/', written_to, 'service_day=' || service_day, 'run_stamp=' || run_stamp) AS dataset_name"
        ),
    )


def analyse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily analysis for all days against the existing store, and return every stored record."""
    warehouse = create_staged_warehouse(spark, data_dir)

    def prepare_segments() -> None:
        stage_tables(warehouse, data_dir, *PING_TABLES, "weather_hours")
        if days := warehouse.pings.days():
            enrich(warehouse, days)

    run_concurrently(
        spark,
        prepare_segments,
        lambda: migrate_cells(
            load_table(spark, data_dir, "stored_cells"), warehouse.store
        ),
    )
    if days := warehouse.segments.partitions():
        analyse(warehouse, days, ANALYSIS_RUN_AT)

    from_this_run = F.col("bus_data_source").startswith(warehouse.segments.path)
    return warehouse.store.read_all().select(
        "store_table",
        "row_key",
        F.coalesce(from_this_run, F.lit(False)).alias("written"),
        *(
            finite_or_null(name).alias(name)
            for name in ("dist_km", "time_h", "speed_kmph")
        ),
        "analysis_date",
        "bus_data_source",
    )


def _read_line_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored segment count and line statistics totals for each refreshed day and line."""
    segment_totals = warehouse.segment_totals.read()
    stored_stats = (
        warehouse.store.read(LINE_STATS)
        .drop("service_day")
        .withColumnRenamed("line", "stored_line")
    )
    # A null line and a line named "None" collide on the row key. Use segment totals for the one that was not stored.
    has_key_collision = F.expr("analysis_date IS NOT NULL AND NOT stored_line <=> line")
    return (
        with_row_key(segment_totals, LINE_STATS)
        .join(stored_stats, "row_key", "left")
        .select(
            *LINE_KEY,
            "segments",
            F.when(has_key_collision, F.col("km"))
            .otherwise(F.col("total_dist_line_km"))
            .alias("total_dist_line_km"),
            F.when(has_key_collision, F.col("hours"))
            .otherwise(F.col("total_time_line_h"))
            .alias("total_time_line_h"),
        )
    )


def _snapshot_totals(warehouse: Warehouse) -> DataFrame:
    totals = _read_line_totals(warehouse)
    return materialize(
        totals.selectExpr(
            *LINE_KEY,
            "segments AS segments_before",
            "total_dist_line_km AS dist_before_km",
        )
    )


def _compare_with_snapshot(before: DataFrame, warehouse: Warehouse) -> DataFrame:
    return null_safe_join(
        _read_line_totals(warehouse), before, LINE_KEY, "left"
    ).fillna(0, ["segments_before"])


def refresh_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job twice for New Year's Eve, and report the segments added by late-arriving files."""
    warehouse = create_staged_warehouse(spark, data_dir, *PING_TABLES, "weather_hours")
    first_run, second_run = SCHEDULED_RUNS
    refresh_yesterday(warehouse, first_run)
    before = _snapshot_totals(warehouse)
    refresh_yesterday(warehouse, second_run)
    return _compare_with_snapshot(before, warehouse).selectExpr(
        *LINE_KEY,
        "segments",
        "segments - segments_before AS new_segments",
        "total_dist_line_km",
        "total_time_line_h",
    )


def refresh_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive, stage the late-arriving files, and rebuild only the affected days."""
    warehouse = create_staged_warehouse(spark, data_dir, "weather_hours")
    landed_before_backfill = F.col("landed_at") < timestamp_literal(BACKFILL_AT)
    stage_tables(warehouse, data_dir, *PING_TABLES, where=landed_before_backfill)
    refresh(warehouse, run_at=BACKFILL_AT)
    before = _snapshot_totals(warehouse)

    stage_tables(warehouse, data_dir, *PING_TABLES, where=~landed_before_backfill)
    rebuilt_days = refresh(warehouse)
    return _compare_with_snapshot(before, warehouse).select(
        *LINE_KEY,
        F.col("service_day").isin(rebuilt_days).alias("rebuilt"),
        "segments_before",
        F.col("segments").alias("segments_after"),
        "dist_before_km",
        F.col("total_dist_line_km").alias("dist_after_km"),
    )


def refresh_revised_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newer weather extracts, recompute affected days, and label each weather record added, removed or kept."""
    warehouse = create_staged_warehouse(spark, data_dir, *PING_TABLES, "weather_hours")
    refresh(warehouse, run_at=ANALYSIS_RUN_AT)
    before = materialize(
        warehouse.store.read_all(WEATHER_LAYOUTS).selectExpr(
            *RECORD_KEY, "dist_km AS dist_before_km", "true AS was"
        )
    )

    merge_extracts(warehouse, load_table(spark, data_dir, "weather_extracts"))
    refresh_weather(warehouse)
    outcome = (
        F.when(F.isnull("was"), "added")
        .when(F.isnull("analysis_date"), "removed")
        .otherwise("kept")
    )
    comparison = warehouse.store.read_all(WEATHER_LAYOUTS).join(
        before, list(RECORD_KEY), "full"
    )
    return comparison.select(
        *RECORD_KEY,
        outcome.alias("outcome"),
        "dist_before_km",
        "dist_km",
        "time_h",
        "speed_kmph",
    )
