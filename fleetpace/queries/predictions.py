"""Queries that fit models. Predictive models are trained only on data from before 2 January 2023."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpace.models import (
    arrivals,
    line_profiles,
    line_recognition,
    regression,
    slow_legs,
    speed_forecast,
)
from fleetpace.operators.tracks import build_track_fixes, track_legs
from fleetpace.sources.tables import load_pings_with_roadworks, load_table

TRAIN_BEFORE = datetime(2023, 1, 2)


def speed_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of precipitation, wind and temperature on bus speed, controlling for rush hour."""
    legs = track_legs(load_table(spark, data_dir, "pings"))
    return regression.fit_speed_regression(
        legs, load_table(spark, data_dir, "weather_hours")
    )


def forecast_line_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each line's hourly speed on held-out days from its history, time of day and weather."""
    legs = track_legs(load_table(spark, data_dir, "pings"))
    return speed_forecast.forecast_line_speed(
        legs, load_table(spark, data_dir, "weather_hours"), TRAIN_BEFORE
    )


def predict_slow_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a bus will be slow or stationary until its next ping."""
    pings = load_table(spark, data_dir, "pings")
    return slow_legs.predict_slow_legs(
        pings, load_table(spark, data_dir, "weather_hours"), TRAIN_BEFORE
    )


def predict_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the remaining travel time to the terminus from each bus position."""
    pings = load_pings_with_roadworks(spark, data_dir)
    return arrivals.predict_arrivals(
        pings, load_table(spark, data_dir, "weather_hours"), TRAIN_BEFORE
    )


def cluster_line_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lines by their morning and afternoon rush-hour slowdown."""
    legs = track_legs(load_table(spark, data_dir, "pings"))
    return line_profiles.cluster_profiles(line_profiles.build_line_profiles(legs))


def infer_line_from_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the line of each held-out track using only its positions."""
    return line_recognition.recognise_lines(
        build_track_fixes(load_table(spark, data_dir, "pings")), TRAIN_BEFORE.date()
    )
