"""Predict whether a bus will be slow or stationary until its next position report."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import timestamp_literal, clock_time
from fleetpace.functions.geo import grid_cell
from fleetpace.models.features import (
    WEATHER_INPUTS,
    time_and_weather_features,
    fit_linear_score,
    compute_label_mean,
    with_target_encoding,
)
from fleetpace.operators.tracks import (
    MAX_LEG_S,
    STANDING_MPS,
    TRACK_KEY,
    track_window,
    build_track_steps,
)
from fleetpace.operators.weather_join import with_hourly_weather
from fleetpace.session import materialize_as_parquet

SLOW_MPS = 3.0
PLACE_CELLS_PER_DEGREE = 400

_NUM_LAGS = 3
_TARGET_ENCODING_GROUPS = {
    "line_effect": ["line"],
    "place_effect": ["prev_cell_y", "prev_cell_x"],
    "pace_effect": ["recent_paces"],
}


def _lag_leg_value(value: Column, offset: int) -> Column:
    """Lag ``value`` by ``offset`` steps; null unless that step is a leg that started within the lookback window."""
    leg_value = F.when(F.col("is_leg"), F.struct("prev_clock_s", value.alias("value")))
    lagged = F.lag(leg_value, offset).over(track_window())
    return F.when(
        F.col("prev_clock_s") - lagged.prev_clock_s <= _NUM_LAGS * MAX_LEG_S,
        lagged.value,
    )


def _build_examples(
    pings: DataFrame, weather: DataFrame, train_before: datetime
) -> DataFrame:
    """Build one labelled example per leg. To avoid leakage, features use only data known at the leg's start."""
    speed = F.col("speed_mps")
    speed_bucket = (
        F.when(speed < STANDING_MPS, 1).when(speed < SLOW_MPS, 2).otherwise(3)
    )
    lag_features = {
        "last_mps": _lag_leg_value(speed, 1),
        "recent_paces": sum(
            F.coalesce(_lag_leg_value(speed_bucket, i + 1), F.lit(0)) * 10**i
            for i in range(_NUM_LAGS)
        ),
        **grid_cell(PLACE_CELLS_PER_DEGREE, "prev_"),
    }
    steps = build_track_steps(pings, before_s=(_NUM_LAGS + 1) * MAX_LEG_S).withColumns(
        lag_features
    )
    return with_hourly_weather(
        steps.filter("on_date AND is_leg"), weather, WEATHER_INPUTS, "prev_clock_s"
    ).select(
        *TRACK_KEY,
        F.col("ping_time").alias("end_time"),
        (speed < SLOW_MPS).cast("double").alias("label"),
        (F.col("ping_time") < timestamp_literal(train_before)).alias("training"),
        "line",
        "prev_clock_s",
        *lag_features,
        *WEATHER_INPUTS,
    )


def predict_slow_legs(
    pings: DataFrame, weather: DataFrame, train_before: datetime
) -> DataFrame:
    """Return the slow label (below 3 m/s) and its predicted probability for legs ending at or after ``train_before``.

    Fits a logistic regression on the bus's recent legs, target-encoded location and line,
    and the time and weather at the leg's start.
    """
    examples = materialize_as_parquet(_build_examples(pings, weather, train_before))
    base_rate = compute_label_mean(examples)
    probability = F.lit(0.5 if base_rate is None else base_rate)
    if base_rate is not None and 0 < base_rate < 1:
        examples = with_target_encoding(
            examples,
            _TARGET_ENCODING_GROUPS,
            base_rate,
            prior_weight=20,
            fold_by=TRACK_KEY,
        )
        features = [
            *map(F.col, _TARGET_ENCODING_GROUPS),
            F.sqrt("last_mps"),
            *time_and_weather_features(clock_time("prev_clock_s")),
        ]
        probability = 1 / (
            1
            + F.exp(
                -fit_linear_score(
                    LogisticRegression(regParam=0.001, tol=1e-4), examples, features
                )
            )
        )
    is_slow = (F.col("label") == 1).alias("slow")
    return examples.filter("NOT training").select(
        "vehicle_number", "end_time", is_slow, probability.alias("probability")
    )
