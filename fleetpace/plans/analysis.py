"""Analysis job that builds five keyed statistics tables from stored segments and yearly weather data."""

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace import layouts
from fleetpace.days import require_days
from fleetpace.layouts import Layout
from fleetpace.operators.records import (
    deduplicate_by_row_key,
    with_provenance,
    with_row_key,
)
from fleetpace.operators.statistics import (
    aggregate_hourly_movement,
    line_rain_stats,
    line_stats,
    join_movement_weather,
    vehicle_stats,
)
from fleetpace.operators.weather_join import compute_hourly_digests
from fleetpace.session import run_concurrently, materialize
from fleetpace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def to_store_records(
    statistics: DataFrame, layout: Layout, run_at: datetime, source: Column
) -> DataFrame:
    """Prepare statistics for the store: deduplicate by row key and add the run stamp and source."""
    return with_provenance(
        deduplicate_by_row_key(with_row_key(statistics, layout)), run_at, source
    )


def build_statistics_tables(
    hourly: DataFrame, weather: DataFrame
) -> dict[str, DataFrame]:
    """Build the five statistics tables, keyed by table name, from materialized hourly movement."""
    vehicles = vehicle_stats(hourly)
    hourly_with_weather = join_movement_weather(
        hourly, weather, ["coco", "wind", "rain"]
    )
    return {
        layouts.VEH_STATS.name: vehicles,
        layouts.LINE_STATS.name: line_stats(vehicles),
        layouts.BUS_WEATHER_STATS.name: vehicle_stats(hourly_with_weather, "coco"),
        layouts.BUS_WEATHER_WIND_STATS.name: vehicle_stats(hourly_with_weather, "wind"),
        layouts.BUS_WEATHER_LINE_STATS.name: line_rain_stats(
            vehicle_stats(hourly_with_weather, "rain")
        ),
    }


def _load_weather_for_days(
    warehouse: Warehouse, days: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return the weather for the years covering ``days``, and the days whose year has a wind column."""
    weather_by_year = {
        year: warehouse.weather.read_year(year)
        for year in sorted({day[:4] for day in days})
    }
    years_missing_wind = [
        year
        for year, weather in weather_by_year.items()
        if "wind" not in weather.columns
    ]
    if years_missing_wind:
        log.warning(
            "the weather of %s has no wind column; skipping its wind statistics",
            ", ".join(years_missing_wind),
        )
    weather = reduce(
        DataFrame.unionByName, map(warehouse.weather.conform, weather_by_year.values())
    )
    return materialize(weather), [
        day for day in days if day[:4] not in years_missing_wind
    ]


def load_hourly_movement(
    warehouse: Warehouse, days: Iterable[str], *extra_aggs: Column
) -> DataFrame:
    """Read the main segment datasets for ``days`` and materialize their hourly movement with any ``extra_aggs``."""
    return materialize(
        aggregate_hourly_movement(warehouse.segments.read(days), *extra_aggs)
    )


def analyse(
    warehouse: Warehouse,
    days: Iterable[str],
    run_at: datetime | None = None,
    replace: bool = False,
    weather_only: bool = False,
    movement: DataFrame | None = None,
) -> None:
    """Compute and store the statistics for one or more days from their main segment datasets.

    Records are upserted by row key; with ``replace``, the days are overwritten instead. Segments are read once
    for all five tables, or for the three weather tables with ``weather_only``. Writes are idempotent, so an
    interrupted run can safely be retried. To skip reading segments, pass the result of
    :func:`load_hourly_movement` for these days as ``movement``.
    """
    days = require_days(days)
    run_at = run_at or datetime.now()
    if missing_days := sorted(set(days).difference(warehouse.segments.partitions())):
        log.warning("no segments are stored for %s", ", ".join(missing_days))
    hourly, (weather, wind_days) = run_concurrently(
        warehouse.spark,
        lambda: load_hourly_movement(warehouse, days) if movement is None else movement,
        lambda: _load_weather_for_days(warehouse, days),
    )
    source = F.concat(F.lit(warehouse.segments.partition_path("")), "service_day")
    write = warehouse.store.replace_days if replace else warehouse.store.upsert

    def write_table(layout: Layout, statistics: DataFrame) -> None:
        target_days = wind_days if layout is layouts.BUS_WEATHER_WIND_STATS else days
        if target_days:
            filtered = statistics.filter(F.col("service_day").isin(target_days))
            write(
                layout, to_store_records(filtered, layout, run_at, source), target_days
            )

    statistics = build_statistics_tables(hourly, weather)
    target_layouts = (
        layouts.WEATHER_LAYOUTS if weather_only else layouts.LAYOUTS.values()
    )
    hours = hourly.select("service_day", "calendar_hour").distinct()
    weather_digests, *_ = run_concurrently(
        warehouse.spark,
        partial(
            materialize,
            hours.join(compute_hourly_digests(weather), "calendar_hour", "left"),
        ),
        *(
            partial(write_table, layout, statistics[layout.name])
            for layout in target_layouts
        ),
    )
    warehouse.weather_met.replace(weather_digests, days)
    log.info("stored the statistics of %d day(s)", len(days))
