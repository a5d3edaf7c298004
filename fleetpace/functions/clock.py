"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpace.functions import ColumnOrName, as_column

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400
CITY_ZONE = "Europe/Warsaw"
RUSH_HOURS = (7, 8, 15, 16, 17)

# Match yyyy-MM-dd HH:mm:ss exactly. A plain cast would also accept padding, fractional seconds and zone names.
_CLOCK_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a tracker timestamp string, returning null unless it is a valid ``yyyy-MM-dd HH:mm:ss``."""
    text = as_column(text)
    return F.when(text.rlike(_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal, dropping its time zone without conversion."""
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return F.expr(f"INTERVAL {count:d} SECOND")


def clock_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since 1970-01-01 00:00:00, ignoring daylight saving time."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("bigint")


def clock_time(clock_s: ColumnOrName) -> Column:
    """Convert wall-clock seconds to a timestamp; the inverse of :func:`clock_seconds`."""
    return F.expr(_EPOCH) + as_column(clock_s) * seconds(1)


def period_number(clock_s: ColumnOrName, period_s: int) -> Column:
    """Return the index of the ``period_s``-second period containing ``clock_s``, counted from the epoch."""
    return F.floor(as_column(clock_s) / period_s)


def hour_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the epoch."""
    return period_number(clock_seconds(timestamp), HOUR_S)


def hour_start(hour_no: ColumnOrName) -> Column:
    """Return the start timestamp of an hour numbered by :func:`hour_number`."""
    return clock_time(as_column(hour_no) * HOUR_S)


def format_day(timestamp: ColumnOrName) -> Column:
    """Format the date of a timestamp as ``yyyyMMdd``."""
    return F.replace(as_column(timestamp).cast("date").cast("string"), F.lit("-"))


def parse_day(day: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string into a date."""
    parts = (
        F.substring(day, start, length).cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2))
    )
    return F.make_date(*parts)


def after_day_end(day: ColumnOrName, minutes: int) -> Column:
    """Return the timestamp ``minutes`` after the midnight that ends a ``yyyyMMdd`` day."""
    return parse_day(day).cast("timestamp_ntz") + seconds(DAY_S + minutes * MINUTE_S)


def is_rush_hour(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp falls in the morning or afternoon peak."""
    return F.hour(timestamp).isin(*RUSH_HOURS)
