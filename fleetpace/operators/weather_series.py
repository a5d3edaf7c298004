"""Extraction, deduplication and gap filling for hourly weather series."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import timestamp_literal, hour_number, hour_start
from fleetpace.operators.weather_join import VALID_HOUR
from fleetpace.schemas import WEATHER_MEASURES

CITY_STATION = "12375"
EXTRACT_HISTORY = timedelta(days=7)
FORECAST_END = datetime(2099, 1, 1)

MAX_INTERPOLATED_SPAN_H = 6
MAX_FORWARD_FILL_H = 3
_BLOCK_H = 1000


def build_station_extract(
    observations: DataFrame, station: str, now: datetime
) -> DataFrame:
    """Return a station's last seven days and its forecast, with the timestamp split into date and hour."""
    in_time_range = F.col("observed_at").between(
        timestamp_literal(now - EXTRACT_HISTORY), timestamp_literal(FORECAST_END)
    )
    measures = [
        name for name in observations.columns if name not in ("station", "observed_at")
    ]
    return observations.filter((F.col("station") == station) & in_time_range).select(
        F.col("observed_at").cast("date").alias("obs_date"),
        F.hour("observed_at").alias("obs_hour"),
        *measures,
    )


def get_rejected_hours(downloads: DataFrame) -> DataFrame:
    """Return rows without a valid date and hour, with a rejection ``reason``."""
    reason = (
        F.when(F.isnull("obs_date"), "no_date")
        .when(F.isnull("obs_hour"), "no_hour")
        .otherwise("bad_hour")
    )
    return downloads.filter(f"({VALID_HOUR}) IS NOT TRUE").withColumn("reason", reason)


def get_latest_per_hour(downloads: DataFrame) -> DataFrame:
    """Return the latest record for each valid hour by ``extracted_at``, treating null as the oldest.

    Ties are broken by the highest measure values, so merging is order-independent and idempotent.
    """
    latest = F.max(F.struct("extracted_at", *WEATHER_MEASURES)).alias("latest")
    return (
        downloads.filter(VALID_HOUR)
        .groupBy("obs_date", "obs_hour")
        .agg(latest)
        .select("obs_date", "obs_hour", "latest.*")
    )


def build_hour_spine(hours: DataFrame, *keys: str) -> DataFrame:
    """Generate every ``hour_no`` from each key's first to last in ``hours``. Long ranges are built in parallel."""
    bounds = hours.groupBy(*keys).agg(
        F.min("hour_no").alias("first_no"), F.max("hour_no").alias("last_no")
    )
    blocks = bounds.withColumn(
        "from_no", F.explode(F.expr(f"sequence(first_no, last_no, {_BLOCK_H})"))
    )
    hour_no = F.explode(
        F.expr(f"sequence(from_no, least(from_no + {_BLOCK_H - 1}, last_no))")
    )
    return blocks.repartition(*keys, "from_no").select(*keys, hour_no.alias("hour_no"))


def _interpolate(before: Column, after: Column) -> Column:
    span = after.hour_no - before.hour_no
    value = (
        before.temp_c
        + (after.temp_c - before.temp_c) * (F.col("hour_no") - before.hour_no) / span
    )
    return F.when(span <= MAX_INTERPOLATED_SPAN_H, F.round(value, 6))


def fill_gaps(observations: DataFrame) -> DataFrame:
    """Add rows for missing hours in each station's series and fill short gaps.

    Temperature is linearly interpolated between readings at most six hours apart. Condition code and wind
    class are forward-filled for up to three hours. Precipitation is too variable to impute.
    """
    observed = observations.select(
        "station",
        hour_number("observed_at").alias("hour_no"),
        "temp_c",
        "prcp",
        "coco",
        "wind",
    ).withColumn("observed", F.lit(True))
    series = build_hour_spine(observed, "station").join(
        observed, ["station", "hour_no"], "left"
    )

    # Partition each station's series into blocks that overlap by the maximum lookback and lookahead.
    hour_no = F.col("hour_no")
    overlap_h = MAX_INTERPOLATED_SPAN_H
    blocks = F.sequence(
        F.floor((hour_no - overlap_h) / _BLOCK_H),
        F.floor((hour_no + overlap_h) / _BLOCK_H),
    )
    block_window = Window.partitionBy("station", "block").orderBy("hour_no")
    reading = F.when(F.isnotnull("temp_c"), F.struct("hour_no", "temp_c"))
    fill_columns = {
        "before": F.last(reading, ignorenulls=True).over(
            block_window.rowsBetween(-overlap_h, -1)
        ),
        "after": F.first(reading, ignorenulls=True).over(
            block_window.rowsBetween(1, overlap_h)
        ),
        **{
            name: F.last(name, ignorenulls=True).over(
                block_window.rowsBetween(-MAX_FORWARD_FILL_H, 0)
            )
            for name in ("coco", "wind")
        },
    }
    return (
        series.withColumn("block", F.explode(blocks))
        .withColumns(fill_columns)
        .filter(F.col("block") == F.floor(hour_no / _BLOCK_H))
        .select(
            "station",
            hour_start(hour_no).alias("observed_at"),
            F.isnotnull("observed").alias("observed"),
            F.coalesce("temp_c", _interpolate(F.col("before"), F.col("after"))).alias(
                "temp_c"
            ),
            "prcp",
            "coco",
            "wind",
        )
    )
