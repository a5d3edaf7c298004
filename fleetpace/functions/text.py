"""Label helpers and string serialization for the keyed store: ``None``, ``nan``, ``7.0``, ``4e-05``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpace.functions import ColumnOrName, as_column
from fleetpace.functions.measures import finite_or_null

NULL_TEXT = "None"

# A plain cast would also accept Java type suffixes and hexadecimal floats, such as 5d and 0x1p3.
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def is_non_empty(label: ColumnOrName) -> Column:
    """Check that a label is neither null nor empty. The result is never null."""
    label = as_column(label)
    return label.isNotNull() & (label != "")


def nulls_last(*column_names: str) -> list[Column]:
    """Build struct fields for the given columns so that struct comparison sorts nulls last."""
    return [
        field
        for name in column_names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]


def format_number(value: ColumnOrName) -> Column:
    """Format a double for the store, using scientific notation only for magnitudes < 1e-4 or >= 1e16."""
    value = as_column(value)
    magnitude = F.abs(value)
    spark_text = value.cast("string")
    positional = F.regexp_replace(
        value.cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*$", "$1"
    )
    exponent = F.substring_index(spark_text, "E", -1).cast("int")
    scientific = F.format_string(
        "%se%+03d", F.regexp_replace(spark_text, r"(\.0)?E.*", ""), exponent
    )
    return (
        F.when(F.isnan(value), "nan")
        .when(magnitude == math.inf, F.when(value > 0, "inf").otherwise("-inf"))
        .when(~spark_text.contains("E"), spark_text)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), positional)
        .when(value.isNotNull(), scientific)
    )


def format_cell(value: ColumnOrName, data_type: str) -> Column:
    """Serialize a value of ``data_type`` to a string for use as a cell value or row key component."""
    text = (
        format_number(value)
        if data_type == "double"
        else as_column(value).cast("string")
    )
    return F.coalesce(text, F.lit(NULL_TEXT))


def parse_cell_number(text: ColumnOrName) -> Column:
    """Parse a cell value as a double, returning null if it is malformed or not finite."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))
