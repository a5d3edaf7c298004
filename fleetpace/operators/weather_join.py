"""Three strategies for joining rows to hourly weather.

* :func:`join_weather` is the inner join behind the daily statistics. It matches a segment to every weather
  row for its hour, so a missing hour drops the segment and a duplicated hour duplicates it.
* :func:`with_hourly_weather` keeps every row exactly once and adds the hourly maximum of each measure.
* :func:`with_latest_condition` also converts local time to UTC to match the weather and forward-fills short gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions import ColumnOrName
from fleetpace.functions.clock import CITY_ZONE, HOUR_S, clock_seconds, period_number
from fleetpace.functions.measures import rain_flag
from fleetpace.operators.skew import join_lookup
from fleetpace.schemas import WEATHER_MEASURES

VALID_HOUR = "obs_date IS NOT NULL AND obs_hour BETWEEN 0 AND 23"


def _calendar_hour(year: Column, date: ColumnOrName, hour: Column) -> Column:
    return (
        (year.cast("bigint") * 100 + F.month(date)) * 100 + F.dayofmonth(date)
    ) * 100 + hour


def with_calendar_hour(df: DataFrame, time_col: str = "ping_time") -> DataFrame:
    """Add the join key ``calendar_hour`` from the service day's year and the month, day and hour of ``time_col``.

    Using the service day's year lets pings match their weather hour even if the tracker reports the wrong year.
    """
    return df.withColumn(
        "calendar_hour",
        _calendar_hour(F.substring("service_day", 1, 4), time_col, F.hour(time_col)),
    )


def key_by_calendar_hour(weather: DataFrame) -> DataFrame:
    """Keep weather rows with a valid date and hour, and add the join key ``calendar_hour``."""
    key = _calendar_hour(F.year("obs_date"), "obs_date", F.col("obs_hour"))
    return weather.filter(VALID_HOUR).withColumn("calendar_hour", key)


def compute_hourly_digests(weather: DataFrame) -> DataFrame:
    """Compute a ``digest`` per ``calendar_hour`` that changes when any of its rows is updated, added or removed."""
    row_hash = F.xxhash64(F.to_json(F.struct(*WEATHER_MEASURES))).cast("decimal(20, 0)")
    return (
        key_by_calendar_hour(weather)
        .groupBy("calendar_hour")
        .agg(F.xxhash64(F.sum(row_hash)).alias("digest"))
    )


def join_weather(segments: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner-join each segment to every weather row for its hour, without time zone conversion."""
    joined = join_lookup(
        with_calendar_hour(segments), key_by_calendar_hour(weather), ["calendar_hour"]
    )
    return joined.drop("calendar_hour")


def with_rain(df: DataFrame) -> DataFrame:
    """Add a ``rain`` flag derived from the ``prcp`` column."""
    return df.withColumn("rain", rain_flag())


def aggregate_hourly_weather(weather: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per ``hour_no`` with the maximum of each measure."""
    hour_no = F.expr("unix_date(obs_date) * 24L + obs_hour").alias("hour_no")
    return (
        weather.filter(VALID_HOUR)
        .groupBy(hour_no)
        .agg(*(F.max(name).alias(name) for name in measures))
    )


def with_hourly_weather(
    df: DataFrame,
    weather: DataFrame,
    measures: Sequence[str],
    clock_s: ColumnOrName = "clock_s",
) -> DataFrame:
    """Add the weather ``measures`` for the hour containing ``clock_s``, or null where there is no reading."""
    keyed = df.withColumn("hour_no", period_number(clock_s, HOUR_S))
    return join_lookup(
        keyed, aggregate_hourly_weather(weather, measures), ["hour_no"], "left"
    ).select(*df.columns, *measures)


def with_latest_condition(
    segments: DataFrame,
    weather: DataFrame,
    time_zone: str = CITY_ZONE,
    max_age_h: int = 3,
) -> DataFrame:
    """Add the latest non-null ``coco`` whose UTC hour started at most ``max_age_h`` hours before the ping.

    The as-of join is implemented as an equi-join on time slots. Slot ``2h`` is the instant hour ``h`` starts and
    slot ``2h + 1`` is the rest of that hour, so each reading is valid for a fixed, inclusive range of slots.
    """
    valid_slots = F.explode(
        F.expr(f"sequence(2 * hour_no, 2 * (hour_no + {max_age_h:d}))")
    )
    latest_per_slot = (
        aggregate_hourly_weather(weather.filter("coco IS NOT NULL"), ["coco"])
        .withColumn("slot", valid_slots)
        .groupBy("slot")
        .agg(F.max_by("coco", "hour_no").alias("coco"))
    )
    utc_hours = (
        clock_seconds(F.convert_timezone(F.lit(time_zone), F.lit("UTC"), "ping_time"))
        / HOUR_S
    )
    keyed = segments.withColumn("slot", F.floor(utc_hours) + F.ceil(utc_hours))
    return join_lookup(keyed, latest_per_slot, ["slot"], "left").drop("slot")
