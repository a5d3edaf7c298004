"""Jobs that keep the weather files up to date."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.operators.weather_series import (
    get_latest_per_hour,
    get_rejected_hours,
    build_station_extract,
)
from fleetpace.session import materialize
from fleetpace.sources.warehouse import Warehouse


def extract_weather(
    warehouse: Warehouse, observations: DataFrame, station: str, now: datetime
) -> DataFrame:
    """Overwrite a station's CSV extract with its last seven days and its forecast, and return the written rows."""
    extract = build_station_extract(observations, station, now).withColumn(
        "station", F.lit(station)
    )
    warehouse.weather_extracts.replace(extract, [station])
    return warehouse.weather_extracts.read([station]).drop("station")


def merge_extracts(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Merge extracts into the yearly files, deduplicating by hour to prevent fan-out when joining to segments.

    New and existing rows with an invalid hour are quarantined with a rejection reason.
    """
    weather_table = warehouse.weather
    rejects = warehouse.weather_rejects

    def merge_with_existing(existing: DataFrame) -> DataFrame:
        candidates = materialize(existing.unionByName(weather_table.conform(extracts)))
        rejects.append(
            get_rejected_hours(candidates)
            .select(*rejects.columns)
            .exceptAll(rejects.read())
        )
        return weather_table.conform(get_latest_per_hour(candidates))

    weather_table.update(None, merge_with_existing)
