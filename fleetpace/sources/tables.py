"""Loaders for input tables stored as ``NAME.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetpace.operators.pings import union_pings
from fleetpace.schemas import TABLE_SCHEMAS


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_all_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed and schema-drifted pings under a common schema."""
    return union_pings(
        load_table(spark, data_dir, "pings"),
        load_table(spark, data_dir, "drifted_pings"),
    )


def load_pings_with_roadworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily pings together with those from roadworks weekends."""
    return load_table(spark, data_dir, "pings").unionByName(
        load_table(spark, data_dir, "roadworks_pings")
    )
