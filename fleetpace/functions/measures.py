"""Numeric checks, unit conversions and the weather categories used to group results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpace.functions import ColumnOrName, as_column
from fleetpace.functions.clock import HOUR_S

KMPH_PER_MPS = 3.6

# Inclusive upper bounds on the condition code for the "best" and "average" weather bands.
BEST_CONDITION_MAX = 2
AVERAGE_CONDITION_MAX = 5


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def total_km() -> Column:
    """Sum ``delta_dist_m`` and convert to kilometres; null if there are no values."""
    return F.sum("delta_dist_m") / 1000


def total_hours() -> Column:
    """Sum ``delta_time_s`` and convert to hours; null if there are no values."""
    return F.sum("delta_time_s") / HOUR_S


def overall_kmph() -> Column:
    """Aggregate speed as total distance over total time, not a mean of speeds; null if total time is zero."""
    return F.try_divide(total_km(), total_hours())


def kmph_where(condition: Column) -> Column:
    """Aggregate :func:`overall_kmph` over the rows matching ``condition``; null if none match."""
    metres, seconds = (
        F.sum(F.when(condition, F.col(name)))
        for name in ("delta_dist_m", "delta_time_s")
    )
    return F.try_divide(metres / 1000, seconds / HOUR_S)


def rain_flag(prcp: ColumnOrName = "prcp") -> Column:
    """Return 1 if there is any precipitation, and 0 if there is none or the amount is null."""
    return F.when(as_column(prcp) > 0, 1).otherwise(0)


def weather_band(coco: ColumnOrName = "coco", unknown: str | None = None) -> Column:
    """Map a condition code to ``best``, ``average`` or ``worst``, and null or NaN to the ``unknown`` argument."""
    coco = as_column(coco)
    return (
        F.when(coco.isNull() | F.isnan(coco), F.lit(unknown))
        .when(coco <= BEST_CONDITION_MAX, "best")
        .when(coco <= AVERAGE_CONDITION_MAX, "average")
        .otherwise("worst")
    )
