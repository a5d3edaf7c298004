"""Hourly city weather, stored as one CSV dataset per year."""

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace import schemas
from fleetpace.sources.folders import Location
from fleetpace.sources.foreign_csv import read_weather_csv
from fleetpace.sources.formats import CSV
from fleetpace.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

_MEASURES_SCHEMA = schemas.to_ddl(schemas.WEATHER_MEASURE_TYPES)
_SCHEMA = f"obs_date date, obs_hour int, extracted_at timestamp_ntz, {_MEASURES_SCHEMA}, year string"


class WeatherFiles(PartitionedTable):
    """Weather table partitioned by year. Columns may differ between years."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, _SCHEMA, ["year"], CSV, sort_by=["obs_date", "obs_hour"]
        )

    def partitions(self, candidates: Iterable[str] | None = None) -> list[str]:
        """List the years that have data files. An empty directory has no CSV header, so it counts as missing."""
        years = super().partitions(candidates)
        return [
            year
            for year in years
            if Location(self.spark, self.partition_path(year)).any_data_file()
        ]

    def conform(self, weather_df: DataFrame) -> DataFrame:
        """Conform ``weather_df`` to the table schema, filling missing columns with nulls and deriving ``year``."""
        aligned_df = super().read([]).unionByName(weather_df, allowMissingColumns=True)
        return aligned_df.withColumn(
            "year", F.lpad(F.year("obs_date").cast("string"), 4, "0")
        ).select(*self.columns)

    def add(self, weather_df: DataFrame) -> None:
        """Append rows to their year partitions without deduplicating hours."""
        self.append(self.conform(weather_df))

    def read_year(self, year: str) -> DataFrame:
        """Read one year with only the columns in its files. If it is missing, log a warning and return no rows."""
        if self.partitions([year]):
            return read_weather_csv(self.spark, self.partition_path(year))
        log.warning("%s holds no weather for %s", self.path, year)
        return super().read([]).drop("year")

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        yearly_dfs = [
            read_weather_csv(self.spark, self.partition_path(year))
            for year in self.partitions(partitions)
        ]
        return reduce(
            DataFrame.unionByName, map(self.conform, yearly_dfs), super().read([])
        )

    def read_for_days(self, days: Iterable[str]) -> DataFrame:
        """Read the full years that contain the given ``yyyyMMdd`` days."""
        return self.read({day[:4] for day in days}).drop("year")
