"""Forecast the hourly speed of each line."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.analytics.weather_effects import line_hours
from fleetpace.functions.clock import timestamp_literal, clock_time, is_rush_hour
from fleetpace.functions.measures import KMPH_PER_MPS
from fleetpace.models.features import (
    WEATHER_INPUTS,
    time_and_weather_features,
    fit_linear_score,
    compute_label_mean,
    with_target_encoding,
)
from fleetpace.operators.weather_join import with_hourly_weather
from fleetpace.session import materialize

MIN_LEGS = 10

# Fallback forecast when there is no training data: the typical commercial speed of a city bus.
DEFAULT_KMPH = 18.0

_TARGET_ENCODING_GROUPS = {
    "line_effect": ["line"],
    "line_peak_effect": ["line", "peak"],
}


def forecast_line_speed(
    legs: DataFrame, weather: DataFrame, train_before: datetime
) -> DataFrame:
    """Return actual and predicted speed for each line and hour with at least ten legs, from ``train_before`` on.

    Fits a ridge regression on the line's historical speed (overall and per peak period), time and weather.
    """
    hour_start = F.col("hour_start")
    hourly_totals = (
        line_hours(legs)
        .filter(f"line IS NOT NULL AND legs >= {MIN_LEGS}")
        .withColumn("hour_start", clock_time("clock_s"))
    )
    examples = materialize(
        with_hourly_weather(hourly_totals, weather, WEATHER_INPUTS).withColumns(
            {
                "label": F.try_divide("delta_dist_m", "delta_time_s") * KMPH_PER_MPS,
                "training": hour_start < timestamp_literal(train_before),
                "peak": F.when(~is_rush_hour(hour_start), "none")
                .when(F.hour(hour_start) < 12, "morning")
                .otherwise("afternoon"),
            }
        )
    )
    label_mean = compute_label_mean(examples)
    prediction = F.lit(DEFAULT_KMPH)
    if label_mean is not None:
        examples = with_target_encoding(
            examples,
            _TARGET_ENCODING_GROUPS,
            label_mean,
            prior_weight=2,
            fold_by=["line", "clock_s"],
        )
        features = [
            *map(F.col, _TARGET_ENCODING_GROUPS),
            *time_and_weather_features(hour_start),
        ]
        prediction = fit_linear_score(
            LinearRegression(regParam=0.05, solver="normal"), examples, features
        )
    predicted_kmph = F.greatest(prediction, F.lit(0.0)).alias("predicted_kmph")
    return examples.filter("NOT training").select(
        "line", "hour_start", F.col("label").alias("actual_kmph"), predicted_kmph
    )
