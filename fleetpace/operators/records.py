"""Conversions between typed statistics and the versioned text cells of a wide-column store."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.text import NULL_TEXT, parse_cell_number, format_cell
from fleetpace.layouts import (
    ANY_TABLE,
    FIELD_NAMES,
    FIELDS,
    KEY_SEPARATOR,
    LAYOUTS,
    PROVENANCE_FIELDS,
    Layout,
)
from fleetpace.operators.distributions import top_n_per_group
from fleetpace.operators.skew import join_lookup
from fleetpace.session import materialize

RECORD_KEY = ("store_table", "row_key")


def with_row_key(df: DataFrame, layout: Layout) -> DataFrame:
    """Add ``row_key``. Key parts are not escaped, so different values can produce the same key."""
    types = dict(df.dtypes)
    key_cols = [FIELDS[name].column if name in FIELDS else name for name in layout.key]
    return df.withColumn(
        "row_key",
        F.concat_ws(
            KEY_SEPARATOR, *(format_cell(name, types[name]) for name in key_cols)
        ),
    )


def with_provenance(df: DataFrame, run_at: datetime, source: Column) -> DataFrame:
    """Add the run timestamp and the segment dataset that each row was computed from."""
    return df.withColumns(
        {"analysis_date": F.lit(run_at.isoformat()), "bus_data_source": source}
    )


def deduplicate_by_row_key(df: DataFrame, precedence: Sequence[str] = ()) -> DataFrame:
    """Keep the greatest row per row key, comparing by ``precedence`` and breaking ties on all other columns."""
    other_cols = [name for name in df.columns if name not in ("row_key", *precedence)]
    deduplicated = df.groupBy("row_key").agg(
        F.max(F.struct(*precedence, *other_cols)).alias("winner")
    )
    return deduplicated.select("row_key", "winner.*")


def to_cells(
    records: DataFrame, layout: Layout, id_cols: Sequence[str] = ("row_key",)
) -> DataFrame:
    """Unpivot all columns except ``id_cols`` into text cells. Raise ``ValueError`` if one has no column family."""
    cells = [
        format_cell(column, data_type).alias(
            layout.cell_name(FIELD_NAMES.get(column, column))
        )
        for column, data_type in records.dtypes
        if column not in id_cols
    ]
    return records.select(*id_cols, *cells).unpivot(
        list(id_cols), None, "cell_name", "cell_value"
    )


def field_name() -> Column:
    """Return ``cell_name`` without its ``family:`` prefix."""
    return F.expr("substring(cell_name, instr(cell_name, ':') + 1)")


def latest_cell_value(cell_name: str) -> Column:
    """Build an aggregate that returns the latest value of a record's cell, or null if the cell is absent."""
    return F.max_by(
        "cell_value", F.when(F.col("cell_name") == cell_name, F.col("written_at"))
    )


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell."""
    return cells.groupBy(*RECORD_KEY, "cell_name").agg(
        F.max_by("cell_value", "written_at").alias("cell_value")
    )


def to_text_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Pivot cells into one row per record with the latest text of each ``layout`` field, ignoring other cells."""
    fields = [
        latest_cell_value(layout.cell_name(name)).alias(
            FIELDS[name].column if name in FIELDS else name
        )
        for name in layout.families
    ]
    return cells.groupBy(*RECORD_KEY).agg(*fields)


def _parse_cell_value(text: Column, data_type: str) -> Column:
    if data_type == "double":
        return parse_cell_number(text)
    if data_type == "int":
        return F.when(text.isin("0", "1"), text.cast("int"))
    return F.when(text != NULL_TEXT, text)


def to_typed_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Apply :func:`to_text_records` and parse IDs and measures into their types. Provenance fields remain strings."""
    fields = [FIELDS[name] for name in layout.families if name not in PROVENANCE_FIELDS]
    return to_text_records(cells, layout).withColumns(
        {name: _parse_cell_value(F.col(name), data_type) for name, data_type in fields}
    )


def with_extra_cells(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``extra_cells``, a map of cell name to latest value for cells that are not in the table's layout."""
    table = F.col("store_table")
    cell_name = F.col("cell_name")
    is_expected = cell_name.isin(ANY_TABLE.cell_names())
    for layout in LAYOUTS.values():
        is_expected = F.when(
            table == layout.name, cell_name.isin(layout.cell_names())
        ).otherwise(is_expected)
    cell_map = F.map_from_entries(
        F.collect_list(F.struct("cell_name", "cell_value"))
    ).alias("extra_cells")
    extra_cells = (
        get_latest_cells(cells.filter(~is_expected)).groupBy(*RECORD_KEY).agg(cell_map)
    )
    return records.join(extra_cells, list(RECORD_KEY), "left")


def with_other_table_fields(records: DataFrame, layout: Layout) -> DataFrame:
    """Add the typed columns of the other tables, populated from ``extra_cells`` where present."""
    raw_values = {
        name: F.col("extra_cells")[ANY_TABLE.cell_name(name)]
        for name in FIELDS
        if name not in layout.families
    }
    return records.withColumns(
        {
            FIELDS[n].column: _parse_cell_value(text, FIELDS[n].data_type)
            for n, text in raw_values.items()
        }
    )


def filter_table_cells(cells: DataFrame, table: str, prefix: str = "") -> DataFrame:
    """Filter cells by table and literal row key ``prefix``. Both predicates are pushed down to the scan."""
    return cells.filter(
        (F.col("store_table") == table) & F.col("row_key").startswith(prefix)
    )


def fetch_records(cells: DataFrame, layout: Layout, prefix: str) -> DataFrame:
    """Return a table's records matching a row key prefix (usually a day), with values as stored text."""
    return to_text_records(filter_table_cells(cells, layout.name, prefix), layout).drop(
        "store_table"
    )


def preview_records(records: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first ``limit`` records in row key order, with their row number in ``place``."""
    first_records = records.orderBy("row_key").limit(limit)
    return top_n_per_group(first_records, [], ["row_key"], limit).select(
        "place", *records.columns
    )


def scan_prefixes(cells: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Scan all tables once and return cell count, version count and last write time per key prefix and record."""
    predicates = {prefix: F.col("row_key").startswith(prefix) for prefix in prefixes}
    if not predicates:
        raise ValueError("give at least one key prefix")
    records = (
        cells.filter(reduce(or_, predicates.values()))
        .groupBy(*RECORD_KEY)
        .agg(
            F.count_distinct("cell_name").alias("cells"),
            F.count("*").alias("versions"),
            F.max("written_at").alias("last_written_at"),
        )
    )
    matched_prefixes = F.array_compact(
        F.array(
            *(F.when(predicate, prefix) for prefix, predicate in predicates.items())
        )
    )
    return records.select(F.explode(matched_prefixes).alias("key_prefix"), "*")


def literal_map(entries: Mapping[str, object]) -> Column:
    """Convert a small dictionary to a literal map column."""
    return F.create_map(*(F.lit(item) for entry in entries.items() for item in entry))


def rekey_cells(cells: DataFrame, source: Layout, target: Layout) -> DataFrame:
    """Map the latest cells of the ``source`` table to their row keys and cell names in the ``target`` layout.

    ``left_out`` is null for cells to copy. Otherwise it is ``incomplete_key`` if the record is missing
    part of the new key, ``key_taken`` if a smaller old key maps to the same new key, or ``unmapped_cell``.
    """
    source_cells = filter_table_cells(cells, source.name)
    key_parts = [latest_cell_value(source.cell_name(name)) for name in target.key]
    # Unlike concat_ws, concat returns null if any part is null.
    new_key = reduce(
        lambda key, part: F.concat(key, F.lit(KEY_SEPARATOR), part), key_parts
    )
    keys = source_cells.groupBy("row_key").agg(new_key.alias("new_key"))
    retained_keys = (
        keys.groupBy("new_key")
        .agg(F.min("row_key").alias("row_key"), F.lit(True).alias("owns"))
        .drop("new_key")
    )
    key_mapping = materialize(keys.join(retained_keys, "row_key", "left"))

    family = F.try_element_at(
        literal_map(target.families_by_lower_name), F.lower(field_name())
    )
    skip_reason = (
        F.when(F.isnull("new_key"), "incomplete_key")
        .when(F.isnull("owns"), "key_taken")
        .when(family.isNull(), "unmapped_cell")
    )
    return join_lookup(get_latest_cells(source_cells), key_mapping, ["row_key"]).select(
        "new_key",
        F.col("cell_name").alias("old_cell_name"),
        F.col("row_key").alias("old_key"),
        F.concat(family, F.lit(":"), field_name()).alias("new_cell_name"),
        "cell_value",
        skip_reason.alias("left_out"),
    )
