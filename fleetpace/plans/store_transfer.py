"""Jobs that move records between cell dumps, typed tables and JSON."""

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import clock_time
from fleetpace.functions.text import parse_cell_number
from fleetpace.layouts import (
    ANY_TABLE,
    BUS_WEATHER_STATS,
    LAYOUTS,
    Layout,
    common_measures,
)
from fleetpace.operators import records
from fleetpace.operators.records import RECORD_KEY
from fleetpace.session import run_concurrently, materialize
from fleetpace.sources.formats import TEXT_LINES
from fleetpace.sources.partitioned import PartitionedTable
from fleetpace.sources.record_store import RecordStore

log = logging.getLogger(__name__)

_REPORT_PRECEDENCE = (
    "total_dist_km",
    "total_time_h",
    "avg_speed_kmph",
    "line",
    "vehicle_number",
    "brigade",
)

# A cell named row_key is exported with a leading colon to avoid colliding with the record's key field.
_ROW_KEY_CELL = ":row_key"


def migrate_table(cells: DataFrame, store: RecordStore, layout: Layout) -> None:
    """Upsert one table's current records from a cell dump into the typed store."""
    table_cells = records.filter_table_cells(cells, layout.name)
    store.upsert(
        layout,
        records.with_extra_cells(
            records.to_typed_records(table_cells, layout), table_cells
        ),
    )


def migrate_cells(cells: DataFrame, store: RecordStore) -> None:
    """Migrate a full cell dump losslessly into the five typed tables. Unknown tables go to a catch-all table."""
    typed = materialize(
        records.with_extra_cells(records.to_typed_records(cells, ANY_TABLE), cells)
    )
    table_col = F.col("store_table")
    upserts = [
        (layout, typed.filter(table_col == name)) for name, layout in LAYOUTS.items()
    ]
    if not (unknown_records := typed.filter(~table_col.isin(*LAYOUTS))).isEmpty():
        log.warning(
            "the dump has records of unknown tables; keeping them in %s", ANY_TABLE.name
        )
        upserts.append((ANY_TABLE, unknown_records))
    run_concurrently(store.spark, *(partial(store.upsert, *args) for args in upserts))


def dump_cells(store: RecordStore, prefix: str = "") -> DataFrame:
    """Return records matching a key prefix from the five typed tables as text cells, versioned by run timestamp."""
    dumps = []
    id_columns = (*RECORD_KEY, "written_at")
    for layout in LAYOUTS.values():
        versioned = store.scan(layout, prefix).withColumns(
            {
                "store_table": F.lit(layout.name),
                "written_at": F.col("analysis_date").try_cast("timestamp_ntz"),
            }
        )
        dumps.append(
            records.to_cells(versioned.drop("extra_cells"), layout, id_columns)
        )
        dumps.append(
            versioned.select(
                *id_columns, F.explode("extra_cells").alias("cell_name", "cell_value")
            )
        )
    cells = reduce(DataFrame.unionByName, dumps)
    return cells.withColumn(
        "written_at", F.coalesce("written_at", clock_time(F.lit(0)))
    )


def build_report_records(
    vehicle_reports: DataFrame, run_at: datetime, source_prefix: str = "segments/"
) -> DataFrame:
    """Convert vehicle reports to ``bus_weather_stats`` records, keeping the row with the highest measures per key."""
    keyed = records.with_row_key(
        vehicle_reports.withColumnRenamed("report_day", "service_day"),
        BUS_WEATHER_STATS,
    )
    source = F.concat(F.lit(source_prefix), "service_day")
    return records.with_provenance(
        records.deduplicate_by_row_key(keyed, _REPORT_PRECEDENCE), run_at, source
    )


def _write_new_dataset(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet dataset and read it back. Fails if the path already exists."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_bulk_load(keyed: DataFrame, layout: Layout, path: str) -> DataFrame:
    """Write records to a new directory as text cells, sorted by key within each file, and return the cells."""
    return _write_new_dataset(
        records.to_cells(keyed, layout).sortWithinPartitions("row_key", "cell_name"),
        path,
    )


def copy_with_layout(
    cells: DataFrame, source: Layout, target: Layout, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Copy a table to a different row key and column family layout. Return the copied and the dropped cells."""
    rekeyed = materialize(records.rekey_cells(cells, source, target))
    retained = (
        rekeyed.filter("left_out IS NULL")
        .drop("left_out")
        .sortWithinPartitions("new_key", "new_cell_name")
    )
    dropped = rekeyed.filter("left_out IS NOT NULL").select(
        "old_key", "old_cell_name", "cell_value", "left_out"
    )
    counts_by_reason = dropped.groupBy("left_out").agg(
        F.count("*"), F.count_distinct("old_key")
    )
    copied_dataset, dropped_dataset, drop_counts = run_concurrently(
        cells.sparkSession,
        partial(_write_new_dataset, retained, f"{output_dir}/{target.name}"),
        partial(_write_new_dataset, dropped, f"{output_dir}/{target.name}_left_out"),
        counts_by_reason.collect,
    )
    for reason, cell_count, record_count in drop_counts:
        log.warning(
            "%s leaves out %d cell(s) of %d record(s): %s",
            target.name,
            cell_count,
            record_count,
            reason,
        )
    return copied_dataset, dropped_dataset


def _get_export_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        "value string, store_table string",
        ["store_table"],
        TEXT_LINES,
        rebalance=False,
    )


def export_json(cells: DataFrame, prefix: str, path: str) -> None:
    """Export records matching a key prefix as one JSON Lines dataset per table, overwriting any previous export.

    Field names omit the column family. If two cells collide, the one whose full name sorts last is kept.
    """
    field_name = F.when(records.field_name() == "row_key", _ROW_KEY_CELL).otherwise(
        records.field_name()
    )
    fields = (
        cells.filter(F.col("row_key").startswith(prefix))
        .groupBy(*RECORD_KEY, field_name.alias("name"))
        .agg(F.max_by("cell_value", F.struct("cell_name", "written_at")).alias("text"))
    )
    key_field = F.struct(F.lit("row_key").alias("name"), F.col("row_key").alias("text"))
    record = F.map_from_entries(
        F.array_prepend(
            F.sort_array(F.collect_list(F.struct("name", "text"))), key_field
        )
    )
    export_table = _get_export_table(cells.sparkSession, path)
    export_table.replace(
        fields.groupBy(*RECORD_KEY).agg(F.to_json(record).alias("value")),
        export_table.partitions(),
    )


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON export in long format, with one row per record and field."""
    # Spark reads the partition value for an empty table name back as null.
    json_lines = _get_export_table(spark, path).read().fillna("", ["store_table"])
    parsed = json_lines.withColumn(
        "record", F.from_json("value", "map<string, string>")
    )
    fields = parsed.select(
        "store_table", F.col("record")["row_key"].alias("row_key"), F.explode("record")
    )
    field_name = F.when(F.col("key") == _ROW_KEY_CELL, "row_key").otherwise(
        F.col("key")
    )
    return fields.filter("key != 'row_key'").select(
        *RECORD_KEY, field_name.alias("field_name"), F.col("value").alias("field_value")
    )


def _get_daily_export_table(spark: SparkSession, export_dir: str) -> PartitionedTable:
    schema = "value string, service_day string, store_table string"
    return PartitionedTable(
        spark, export_dir, schema, ["service_day", "store_table"], TEXT_LINES
    )


def export_days(store: RecordStore, days: Iterable[str], export_dir: str) -> None:
    """Scan all tables by each day's key prefix and overwrite that day's JSON export with the results."""
    for day in days:
        export_json(
            dump_cells(store, day),
            day,
            _get_daily_export_table(store.spark, export_dir).partition_path(day),
        )


def read_daily_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the day, distance, time and speed of every record exported by :func:`export_days`."""
    record = F.col("record")

    def extract_measure(name: str) -> Column:
        fields = records.literal_map(
            {table: common_measures(layout)[name] for table, layout in LAYOUTS.items()}
        )
        return parse_cell_number(record[fields[F.col("store_table")]]).alias(name)

    measures = map(extract_measure, common_measures(ANY_TABLE))
    parsed = (
        _get_daily_export_table(spark, export_dir)
        .read()
        .withColumn("record", F.from_json("value", "map<string, string>"))
    )
    return parsed.select(
        "store_table",
        record.row_key.alias("row_key"),
        record.Date.alias("service_day"),
        *measures,
    )
