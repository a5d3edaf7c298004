"""Queries that maintain the weather time series and measure how weather affects bus performance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpace.analytics import quality, weather_effects
from fleetpace.operators.segments import to_segments
from fleetpace.operators.tracks import track_legs
from fleetpace.operators.weather_series import CITY_STATION, fill_gaps
from fleetpace.plans.weather import extract_weather, merge_extracts
from fleetpace.queries.staging import create_staged_warehouse
from fleetpace.sources.tables import load_table

EXTRACT_AT = datetime(2023, 1, 4)


def _load_legs_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return track_legs(load_table(spark, data_dir, "pings")), load_table(
        spark, data_dir, "weather_hours"
    )


def weather_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city station's last seven days of observations and its forecast to CSV."""
    observations = load_table(spark, data_dir, "station_observations")
    return extract_weather(
        create_staged_warehouse(spark, data_dir), observations, CITY_STATION, EXTRACT_AT
    )


def merge_weather_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping extracts into the yearly weather files, deduplicating to one row per hour."""
    warehouse = create_staged_warehouse(spark, data_dir, "weather_hours")
    merge_extracts(warehouse, load_table(spark, data_dir, "weather_extracts"))
    return warehouse.weather.read().drop("year")


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later extracts revise forecasts and recent observations."""
    return quality.weather_revisions(load_table(spark, data_dir, "weather_extracts"))


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing hours to each station's time series and fill short gaps."""
    return fill_gaps(load_table(spark, data_dir, "station_observations"))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours for which the weather join drops or duplicates segments."""
    return quality.weather_coverage(
        load_table(spark, data_dir, "pings"),
        load_table(spark, data_dir, "weather_hours"),
    )


def zone_aligned_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by line and condition code, joining local times to UTC weather and counting each segment once."""
    segments = to_segments(load_table(spark, data_dir, "pings"))
    return weather_effects.zone_aligned_line_stats(
        segments, load_table(spark, data_dir, "weather_hours")
    )


def rain_effect_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much rain slows each line, controlling for hour of day."""
    return weather_effects.rain_effect(*_load_legs_and_weather(spark, data_dir))


def rain_delay_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's total rain delay in vehicle hours."""
    return weather_effects.rain_delay(*_load_legs_and_weather(spark, data_dir))


def weather_speed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each line's hourly speed with precipitation, wind, temperature and condition code."""
    return weather_effects.speed_correlations(*_load_legs_and_weather(spark, data_dir))


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bus speed per grid cell and weather band."""
    return weather_effects.speed_grid(*_load_legs_and_weather(spark, data_dir))
