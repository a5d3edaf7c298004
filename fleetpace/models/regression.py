"""Linear regression of bus speed on precipitation, wind and temperature, controlling for rush hour."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetpace.functions.clock import HOUR_S, clock_time, is_rush_hour, period_number
from fleetpace.functions.measures import KMPH_PER_MPS
from fleetpace.operators.weather_join import with_hourly_weather

WEATHER_TERMS = ("prcp", "wspd", "temp_c")
TERMS = ("intercept", *WEATHER_TERMS, "rush")

# Predictors count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-9


def _solve_normal_equations(sums: Row) -> list[float] | None:
    """Compute least-squares coefficients from the cross-product sums, or return None if they are not unique."""
    if not sums.n or not all(sums.varies):
        return None
    products = np.zeros((len(TERMS), len(TERMS)))
    products[np.triu_indices(len(TERMS))] = sums.products
    moments = (products + np.triu(products, 1).T) / sums.n
    speed_moments = np.array(sums.with_speed) / sums.n

    means = moments[0, 1:]
    mean_speed = speed_moments[0]
    covariance = moments[1:, 1:] - np.outer(means, means)
    stddev = np.sqrt(np.diag(covariance).clip(min=0))
    if (
        not stddev.all()
        or np.linalg.eigvalsh(covariance / np.outer(stddev, stddev)).min()
        < _COLLINEARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(covariance, speed_moments[1:] - means * mean_speed)
    return [float(mean_speed - means @ slopes), *slopes.tolist()]


def fit_speed_regression(legs: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit an ordinary least squares model of leg speed in km/h and return one row per term.

    Coefficients are null if the fit is not unique. All predictors are constant within an hour, so the
    normal equations can be built from each hour's leg count and sum of speeds.
    """
    hourly_totals = legs.groupBy(
        (period_number("clock_s", HOUR_S) * HOUR_S).alias("clock_s")
    ).agg(
        F.count("*").alias("legs"), (F.sum("speed_mps") * KMPH_PER_MPS).alias("speeds")
    )
    design_matrix = (
        with_hourly_weather(hourly_totals, weather, WEATHER_TERMS)
        .dropna(subset=list(WEATHER_TERMS))
        .withColumns(
            {
                "intercept": F.lit(1.0),
                "rush": is_rush_hour(clock_time("clock_s")).cast("double"),
            }
        )
    )
    term_pairs = combinations_with_replacement(TERMS, 2)
    sums = design_matrix.agg(
        F.sum("legs").alias("n"),
        F.array(
            *(F.expr(f"sum(legs * {left} * {right})") for left, right in term_pairs)
        ).alias("products"),
        F.array(*(F.expr(f"sum(speeds * {term})") for term in TERMS)).alias(
            "with_speed"
        ),
        F.array(*(F.expr(f"min({term}) < max({term})") for term in TERMS[1:])).alias(
            "varies"
        ),
    ).first()
    coefficients = _solve_normal_equations(sums) or [None] * len(TERMS)
    coefficient_table = pa.table(
        {
            "term": TERMS,
            "coefficient": pa.array(coefficients, pa.float64()),
            "n": [sums.n or 0] * len(TERMS),
        }
    )
    return legs.sparkSession.createDataFrame(coefficient_table)
