"""Predict a bus's remaining travel time to its terminus."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.analytics.trips import assign_steps_to_pieces
from fleetpace.functions.clock import timestamp_literal, clock_time
from fleetpace.functions.geo import equirectangular_m
from fleetpace.models.features import (
    WEATHER_INPUTS,
    time_and_weather_features,
    fit_linear_score,
)
from fleetpace.operators.skew import join_lookup
from fleetpace.operators.weather_join import with_hourly_weather
from fleetpace.session import materialize, materialize_as_parquet

# Fallback pace when there are no training trips: 18 km/h.
DEFAULT_SECONDS_PER_M = 0.2

_ROUTE_KEY = ["line", "from_terminus"]
# The distance at which a bus's observed pace gets the same weight as its route's pace.
_PACE_PRIOR_M = 1500.0


def _build_examples(
    pings: DataFrame, weather: DataFrame, train_before: datetime
) -> DataFrame:
    """Build one example per GPS fix within a trip. Only ``label``, ``trip_m`` and ``training`` use future data."""
    distance_a, distance_b = (
        equirectangular_m("lat", f"{end}_lat", "lon", f"{end}_lon") for end in "ab"
    )
    trip_fixes = assign_steps_to_pieces(pings).filter(
        "kind = 'trip' AND clock_s < end_s"
    )
    return with_hourly_weather(trip_fixes, weather, WEATHER_INPUTS).select(
        "vehicle_number",
        "ping_time",
        *_ROUTE_KEY,
        "opens",
        "done_m",
        F.expr("clock_s - start_s").alias("elapsed_s"),
        F.when(F.expr("from_terminus = 'a' AND termini = 2"), distance_b)
        .otherwise(distance_a)
        .alias("beeline_m"),
        *WEATHER_INPUTS,
        F.expr("end_s - clock_s").alias("label"),
        F.col("piece_m").alias("trip_m"),
        (clock_time("end_s") < timestamp_literal(train_before)).alias("training"),
    )


def predict_arrivals(
    pings: DataFrame, weather: DataFrame, train_before: datetime
) -> DataFrame:
    """Return the actual and predicted seconds to arrival for each fix in trips ending at or after ``train_before``.

    Earlier trips provide each route's median length and pace, which give a baseline estimate for the remaining
    distance. Routes with no earlier trips fall back to the straight-line distance to the terminus at the fleet-wide
    pace. A linear regression adjusts the baseline for the bus's observed pace, the time of day and the weather.
    """
    examples = materialize_as_parquet(_build_examples(pings, weather, train_before))
    train_trips = examples.filter("training AND opens AND trip_m > 0")
    median_pace = F.percentile_approx(F.expr("(elapsed_s + label) / trip_m"), 0.5)
    route_stats = train_trips.groupBy(*_ROUTE_KEY).agg(
        F.percentile_approx("trip_m", 0.5).alias("route_m"), median_pace.alias("pace")
    )
    fleet_pace = train_trips.agg(median_pace).first()[0]
    examples = join_lookup(examples, materialize(route_stats), _ROUTE_KEY, "left")

    pace = F.coalesce("pace", F.lit(fleet_pace or DEFAULT_SECONDS_PER_M))
    predicted = baseline = (
        F.greatest(F.col("route_m") - F.col("done_m"), "beeline_m") * pace
    )
    if fleet_pace:
        pace_ratio = (F.col("elapsed_s") / pace + _PACE_PRIOR_M) / (
            F.col("done_m") + _PACE_PRIOR_M
        )
        factors = [
            F.lit(1.0),
            F.least(pace_ratio, F.lit(2.0)),
            *time_and_weather_features(F.col("ping_time")),
        ]
        features = [
            F.col("beeline_m") * pace,
            *(baseline * factor.cast("double") for factor in factors),
        ]
        predicted = F.greatest(
            fit_linear_score(LinearRegression(regParam=0.01), examples, features),
            F.lit(0.0),
        )
    return examples.filter("NOT training").select(
        "vehicle_number",
        "ping_time",
        "line",
        F.col("label").alias("actual_s"),
        predicted.alias("predicted_s"),
    )
