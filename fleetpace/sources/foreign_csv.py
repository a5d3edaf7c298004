"""Readers for external CSV files, with columns resolved by header name."""

import csv
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetpace import schemas
from fleetpace.days import DAY_IN_NAME_PATTERN
from fleetpace.layouts import FIELD_NAMES
from fleetpace.sources.folders import Location
from fleetpace.sources.formats import CSV

# Map internal column names to the weather provider's and record store's headers, where they differ.
WEATHER_HEADERS = {"obs_date": "date", "obs_hour": "hour", "temp_c": "temp"}
REPORT_HEADERS = {**FIELD_NAMES, "avg_speed_line_mps": "AvgSpeedLine_mps"}

_Header = tuple[str, ...]


def _normalize_column_names(
    header: Iterable[str], column_to_header: Mapping[str, str]
) -> list[str]:
    header_to_column = {
        name.lower(): column for column, name in column_to_header.items()
    }
    return [
        header_to_column.get(name.strip().lower(), name.strip().lower())
        for name in header
    ]


def _group_files_by_header(files: Iterable[Location]) -> dict[_Header, list[Location]]:
    """Group files by header row so that each group can be read in one scan."""
    groups = defaultdict(list)
    for file in files:
        if line := file.first_line():
            groups[tuple(next(csv.reader([line.removeprefix("\N{BOM}")])))].append(file)
    return groups


def _read_csv_group(
    files: Sequence[Location],
    header: _Header,
    columns: list[str],
    schema: str,
    *extra_columns: Column,
) -> DataFrame:
    """Read files that share a header, selecting the ``columns`` in ``schema`` and casting them to its types."""
    names = (
        name if name and columns.index(columns[index]) == index else f"_c{index}"
        for index, name in enumerate(header)
    )
    reader = CSV.reader(files[0].spark).schema(
        StructType([StructField(name, StringType()) for name in names])
    )
    raw_df = reader.load([file.path for file in files], enforceSchema=True).select(
        "*", *extra_columns
    )
    positional_df = raw_df.toDF(
        *map(str, range(len(header))), *raw_df.columns[len(header) :]
    )
    matched_fields = (
        field for field in StructType.fromDDL(schema) if field.name in columns
    )
    typed_columns = (
        positional_df[columns.index(field.name)]
        .try_cast(field.dataType)
        .alias(field.name)
        for field in matched_fields
    )
    return positional_df.select(*typed_columns, *positional_df.columns[len(header) :])


def _union_by_name(
    spark: SparkSession, dfs: Sequence[DataFrame], schema: str
) -> DataFrame:
    dfs = dfs or [CSV.reader(spark).schema(schema).load([])]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the known columns present in a weather extract or yearly file, ignoring header order and case."""
    groups = _group_files_by_header(Location(spark, path).data_files())
    schema = schemas.WEATHER_EXTRACTS_SCHEMA
    dfs = [
        _read_csv_group(
            files, header, _normalize_column_names(header, WEATHER_HEADERS), schema
        )
        for header, files in groups.items()
    ]
    return _union_by_name(spark, dfs, schema)


def _extract_day_from_path(explicit_files: Sequence[str]) -> Column:
    """Extract the day from the file name for ``explicit_files``, otherwise from the parent directory name."""
    dir_name, file_name = (
        F.url_decode(F.split_part("_metadata.file_path", F.lit("/"), F.lit(index)))
        for index in (-2, -1)
    )
    source_name = F.when(
        file_name.isin([path.rpartition("/")[2] for path in explicit_files]), file_name
    ).otherwise(dir_name)
    return F.regexp_substr(source_name, F.lit(DAY_IN_NAME_PATTERN)).alias("named_day")


def read_report_csvs(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    required_headers: Sequence[str],
) -> DataFrame:
    """Read line or vehicle reports from files or directories named by report day. Identifiers remain strings.

    Raises ``ValueError`` if a file lacks any of ``required_headers``. Other missing ``schema`` columns are null.
    """
    all_files = [file for path in paths for file in Location(spark, path).data_files()]
    report_day = _extract_day_from_path(
        sorted({file.path for file in all_files}.intersection(paths))
    )
    dfs = [_union_by_name(spark, [], schema)]
    for header, files in _group_files_by_header(all_files).items():
        columns = _normalize_column_names(header, REPORT_HEADERS)
        if missing_headers := [
            name
            for name, column in zip(
                required_headers,
                _normalize_column_names(required_headers, REPORT_HEADERS),
            )
            if column not in columns
        ]:
            raise ValueError(
                f"{files[0].path} lacks the column {' and the column '.join(missing_headers)}"
            )
        df = _read_csv_group(files, header, columns, schema, report_day)
        dfs.append(df.drop("report_day").withColumnRenamed("named_day", "report_day"))
    return _union_by_name(spark, dfs, schema)
