"""Migrate data from a legacy installation so its history can be analysed without the original pings."""

import logging

from pyspark.sql import functions as F

from fleetpace.days import batch_days
from fleetpace.sources import legacy_archive
from fleetpace.sources.foreign_csv import read_weather_csv
from fleetpace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_archive(
    warehouse: Warehouse, segment_dir: str, weather_dir: str, zone: str = "UTC"
) -> list[str]:
    """Import legacy segments and weather into the warehouse, and return the imported days.

    Matching day and year partitions are overwritten, so the import is idempotent. The source directories are
    not modified. ``zone`` is the session time zone used by the legacy installation.
    """
    spark = warehouse.spark
    days = legacy_archive.list_segment_days(spark, segment_dir)
    for day_batch in batch_days(days):
        warehouse.segments.replace(
            legacy_archive.read_segments(spark, segment_dir, day_batch, zone), day_batch
        )
    paths_by_year = legacy_archive.list_weather_files(spark, weather_dir)
    for year, path in paths_by_year.items():
        hourly_weather = warehouse.weather.conform(read_weather_csv(spark, path))
        warehouse.weather.replace(
            hourly_weather.withColumn("year", F.lit(year)), [year]
        )
    log.info(
        "imported %d day(s) of segments and %d year(s) of weather",
        len(days),
        len(paths_by_year),
    )
    return days
