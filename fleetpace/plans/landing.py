"""Jobs that ingest, repair and validate the ping archive."""

from contextlib import closing
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace import schemas
from fleetpace.analytics.quality import with_validation_verdict
from fleetpace.operators.feed import parse_feed_entries
from fleetpace.operators.pings import repair_coordinates, with_lon_source
from fleetpace.operators.skew import null_safe_join
from fleetpace.session import ScratchTable, run_concurrently
from fleetpace.sources.partitioned import PartitionedTable, collect_partition_values
from fleetpace.sources.warehouse import Warehouse

_ENTRY_KEY = ("response_id", "item_no")


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep the earliest response per ``response_id``. Payloads are shuffled only if duplicate IDs exist."""
    if responses.groupBy("response_id").count().filter("count > 1").isEmpty():
        return responses
    earliest = F.min(F.struct("polled_at", "payload")).alias("first")
    return (
        responses.groupBy("response_id").agg(earliest).select("response_id", "first.*")
    )


def ingest_responses(warehouse: Warehouse, responses: DataFrame) -> list[str]:
    """Archive valid pings from raw feed responses, quarantine invalid entries, and return the affected days.

    Ingestion is idempotent: entries written by an earlier run are skipped.
    """

    def filter_new_entries(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        return null_safe_join(
            incoming,
            existing.filter("response_id IS NOT NULL").select(*_ENTRY_KEY),
            _ENTRY_KEY,
            "anti",
        )

    with closing(ScratchTable()) as scratch_table:
        entries = parse_feed_entries(_deduplicate_responses(responses), scratch_table)
        days = collect_partition_values(entries, "service_day")
        valid = filter_new_entries(
            entries.filter("reason IS NULL").drop("reason", "raw"),
            warehouse.pings.read(days),
        )
        rejected = filter_new_entries(
            entries.filter("reason IS NOT NULL"), warehouse.feed_quarantine.read(days)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.pings.append(valid),
            lambda: warehouse.feed_quarantine.append(rejected),
        )
    return days


def repair_archive(batches: list[DataFrame], path: str) -> PartitionedTable:
    """Write mixed-schema pings to one Parquet table partitioned by day, recording the source of each longitude."""
    repaired = reduce(
        DataFrame.unionByName,
        (repair_coordinates(with_lon_source(batch)) for batch in batches),
    )
    table = PartitionedTable(
        repaired.sparkSession,
        path,
        f"{schemas.PINGS_SCHEMA}, lon_source string",
        ["service_day"],
        rebalance=False,
    )
    table.overwrite(repaired)
    return table


def clean_archive(
    pings: DataFrame, path: str
) -> tuple[PartitionedTable, PartitionedTable]:
    """Split pings into clean and quarantine tables, partitioned by day, and return both tables.

    Both are written in one pass, as sibling directories. A rerun overwrites the days present in ``pings`` in both.
    """
    spark = pings.sparkSession
    schema = f"{schemas.PINGS_SCHEMA}, verdict string"
    combined = PartitionedTable(
        spark,
        path,
        f"{schema}, kept_in string",
        ["kept_in", "service_day"],
        rebalance=False,
    )
    clean, quarantine = (
        PartitionedTable(spark, combined.partition_path(name), schema, ["service_day"])
        for name in ("clean", "quarantine")
    )
    destination = F.when(F.col("verdict") == "ok", "clean").otherwise("quarantine")
    days = (
        collect_partition_values(pings, "service_day") if combined.partitions() else []
    )
    with clean.emptied_unless_written(days), quarantine.emptied_unless_written(days):
        combined.overwrite(
            with_validation_verdict(pings).withColumn("kept_in", destination)
        )
    return clean, quarantine
