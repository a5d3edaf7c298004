"""Queries that ingest, repair, clean and profile pings."""

from pyspark.sql import DataFrame, SparkSession

from fleetpace.analytics import quality
from fleetpace.plans import landing
from fleetpace.queries.staging import PING_TABLES, create_staged_warehouse
from fleetpace.schemas import REPORT_COLUMNS
from fleetpace.session import make_scratch_path
from fleetpace.sources.tables import load_table


def land_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw JSON feed responses into daily Avro partitions with a stable schema."""
    warehouse = create_staged_warehouse(spark, data_dir)
    days = landing.ingest_responses(
        warehouse, load_table(spark, data_dir, "feed_responses")
    )
    return warehouse.pings.read(days).select(
        "response_id", "item_no", "service_day", *REPORT_COLUMNS
    )


def repair_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all pings to one schema, so that union-typed longitudes need no special reader."""
    batches = [load_table(spark, data_dir, name) for name in PING_TABLES]
    return landing.repair_archive(batches, make_scratch_path(spark, "repaired")).read()


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pings into clean and quarantine tables, and return every ping with its validation verdict."""
    clean, quarantine = landing.clean_archive(
        load_table(spark, data_dir, "pings"), make_scratch_path(spark, "cleaned")
    )
    return clean.read().unionByName(quarantine.read())


def ping_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid timestamps, invalid positions, missing labels and late-arriving pings per day."""
    return quality.ping_quality(
        *(load_table(spark, data_dir, name) for name in PING_TABLES)
    )


def feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise successful, refused and malformed position feed responses per hour."""
    return quality.feed_health(load_table(spark, data_dir, "feed_responses"))
