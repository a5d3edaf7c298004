"""Consistency checks on a dump of the keyed store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.text import parse_cell_number
from fleetpace.layouts import ANY_TABLE, KEY_SEPARATOR, LAYOUTS, LINE_STATS, VEH_STATS
from fleetpace.operators.records import RECORD_KEY, latest_cell_value, literal_map

TOLERANCE_KM = 0.001


def _lookup_by_store_table(values: dict[str, object]) -> Column:
    return F.try_element_at(literal_map(values), "store_table")


def audit_records(cells: DataFrame) -> DataFrame:
    """Return one row per record and problem: missing or unexpected cells, a key mismatch or an unknown table.

    Each record's cells are aggregated into a bitmask with one bit per known name and one for all unknown names.
    """
    cell_bits = {name: 2 << index for index, name in enumerate(ANY_TABLE.cell_names())}
    cell_bit = F.coalesce(
        F.try_element_at(literal_map(cell_bits), "cell_name"), F.lit(1)
    )
    keys_from_ids = {
        name: F.concat_ws(
            KEY_SEPARATOR,
            *(latest_cell_value(layout.cell_name(field)) for field in layout.key),
        )
        for name, layout in LAYOUTS.items()
    }
    records = cells.groupBy(*RECORD_KEY).agg(
        F.bit_or(cell_bit).alias("present"),
        _lookup_by_store_table(keys_from_ids).alias("id_key"),
    )

    def get_expected_mask(family: str | None = None) -> Column:
        return _lookup_by_store_table(
            {
                name: sum(map(cell_bits.get, layout.cell_names(family)))
                for name, layout in LAYOUTS.items()
            }
        )

    def has_bits_not_in(mask: Column, other_mask: Column) -> Column:
        return mask.bitwiseAND(F.bitwise_not(other_mask)) != 0

    present_mask = F.col("present")
    checks = {
        f"missing_{family}": has_bits_not_in(get_expected_mask(family), present_mask)
        for family in ("id", "meta", "stats")
    }
    checks["unexpected_cell"] = has_bits_not_in(present_mask, get_expected_mask())
    checks["key_mismatch"] = ~checks["missing_id"] & (
        F.col("id_key") != F.col("row_key")
    )
    checks["unknown_table"] = ~F.col("store_table").isin(*LAYOUTS)
    failed_check = F.explode(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    return records.select(*RECORD_KEY, failed_check.alias("problem")).filter(
        "problem IS NOT NULL"
    )


def reconcile_lines(cells: DataFrame) -> DataFrame:
    """Reconcile the stored line distance with the sum of the stored vehicle distances per day and line."""
    is_vehicle = F.col("store_table") == VEH_STATS.name
    vehicle_km_cell = VEH_STATS.cell_name("TotalDist_km")
    line_km_cell = LINE_STATS.cell_name("TotalDistLine_km")
    distance = F.when(is_vehicle, latest_cell_value(vehicle_km_cell)).otherwise(
        latest_cell_value(line_km_cell)
    )
    records = (
        cells.filter(F.col("store_table").isin(VEH_STATS.name, LINE_STATS.name))
        .filter(
            F.col("cell_name").isin(
                "id:Date", "id:Lines", vehicle_km_cell, line_km_cell
            )
        )
        .groupBy(*RECORD_KEY)
        .agg(
            latest_cell_value("id:Date").alias("service_day"),
            latest_cell_value("id:Lines").alias("line"),
            F.coalesce(parse_cell_number(distance), F.lit(0.0)).alias("km"),
        )
        .dropna(subset=["service_day", "line"])
    )
    totals = records.groupBy("service_day", "line").agg(
        F.count_if(is_vehicle).alias("vehicle_records"),
        F.count_if(~is_vehicle).alias("line_records"),
        F.sum(F.when(is_vehicle, F.col("km")).otherwise(0.0)).alias("vehicle_km"),
        F.sum(F.when(is_vehicle, 0.0).otherwise(F.col("km"))).alias("line_km"),
    )
    status = (
        F.when(F.col("line_records") == 0, "no_line")
        .when(F.col("vehicle_records") == 0, "no_vehicles")
        .when(F.abs(F.col("vehicle_km") - F.col("line_km")) > TOLERANCE_KM, "differs")
        .otherwise("ok")
    )
    return totals.withColumn("verdict", status)
