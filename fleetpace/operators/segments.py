"""Build segments by pairing each raw ping with the previous one.

No cleaning is applied. Duplicates, stale timestamps and position jumps are kept, so the daily statistics
account for every ingested row. :mod:`fleetpace.operators.tracks` is the cleaned counterpart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import parse_timestamp
from fleetpace.functions.geo import DistanceFormula, equirectangular_m
from fleetpace.operators.skew import GroupSizes, with_lag
from fleetpace.schemas import REPORT_COLUMNS

# The vehicle comes first because Spark sorts fastest when the leading key has high cardinality.
VEHICLE_DAY = ("vehicle_number", "service_day")
PREVIOUS_POSITION = {"prev_time": "ping_time", "prev_lat": "lat", "prev_lon": "lon"}

# Sort on every reported value so results are deterministic regardless of input order.
PING_ORDER = ("ping_time", "lat", "lon", "line", "brigade")

_AXES = ("lat", "lon")
_STEPS_PER_DEGREE = 1e7


def parse_reports(pings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ping columns that segments need, plus any ``extra_cols``, and parse ``ping_time``."""
    return pings.select("service_day", *REPORT_COLUMNS, *extra_cols).withColumn(
        "ping_time", parse_timestamp("ping_time")
    )


def compact_coordinates(df: DataFrame) -> DataFrame:
    """Losslessly encode coordinates as fixed-point integers to reduce storage and shuffle size.

    Receivers report up to seven decimals, but as doubles those use all eight bytes. Coordinates that round-trip
    exactly move to an integer ``<axis>_steps`` column. All others stay in the original column.
    """
    columns = {}
    for axis in _AXES:
        encoded = F.rint(F.col(axis) * _STEPS_PER_DEGREE).try_cast("int")
        # Exclude zero because an integer cannot preserve the sign of -0.0.
        is_lossless = (encoded / _STEPS_PER_DEGREE == F.col(axis)) & (encoded != 0)
        columns |= {
            axis: F.when(is_lossless, None).otherwise(F.col(axis)),
            f"{axis}_steps": F.when(is_lossless, encoded),
        }
    return df.withColumns(columns)


def _decode_coordinate(name: str) -> Column:
    return F.coalesce(name, F.col(f"{name}_steps") / _STEPS_PER_DEGREE)


def restore_coordinates(df: DataFrame, prefix: str = "") -> DataFrame:
    """Reverse :func:`compact_coordinates` for the ``lat`` and ``lon`` columns with the given ``prefix``."""
    names = [prefix + axis for axis in _AXES]
    return df.withColumns({name: _decode_coordinate(name) for name in names}).drop(
        *(f"{name}_steps" for name in names)
    )


def with_previous_position(
    reports: DataFrame, group_sizes: GroupSizes | None = None
) -> DataFrame:
    """Add the time and position of the vehicle's previous ping on the same service day to parsed reports."""
    order_by = [
        _decode_coordinate(name) if name in _AXES else name for name in PING_ORDER
    ]
    lag_cols = PREVIOUS_POSITION | {
        f"prev_{axis}_steps": f"{axis}_steps" for axis in _AXES
    }
    pairs = with_lag(
        compact_coordinates(reports), VEHICLE_DAY, order_by, lag_cols, group_sizes
    )
    return restore_coordinates(restore_coordinates(pairs), "prev_")


def with_movement(
    pairs: DataFrame, distance: DistanceFormula = equirectangular_m
) -> DataFrame:
    """Add elapsed seconds, distance in metres and speed since the previous ping. Speed is null if no time elapsed."""
    return pairs.withColumns(
        {
            "delta_time_s": F.expr("CAST(ping_time - prev_time AS BIGINT)"),
            "delta_dist_m": distance(
                *map(F.col, ("lat", "prev_lat", "lon", "prev_lon"))
            ).cast("double"),
        }
    ).withColumn("speed_instant_mps", F.try_divide("delta_dist_m", "delta_time_s"))


def to_segments(
    pings: DataFrame, distance: DistanceFormula = equirectangular_m
) -> DataFrame:
    """Build one segment per ping. Each segment takes its line and brigade from the ping that ends it."""
    return with_movement(with_previous_position(parse_reports(pings)), distance)
