"""Scheduled jobs that reprocess days with new pings or revised weather.

The refresh ledger stores one small file per day with the fingerprint of the ping files used in its
last build, and the analysis records the weather used for each day. Both are written last, so a day
whose rebuild was interrupted remains stale.
"""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import functions as F

from fleetpace.days import batch_days, to_local_time, previous_day, require_days
from fleetpace.functions.clock import CITY_ZONE, timestamp_literal
from fleetpace.functions.measures import total_hours, total_km
from fleetpace.layouts import VEH_STATS
from fleetpace.operators.statistics import LINE_KEY
from fleetpace.operators.weather_join import compute_hourly_digests
from fleetpace.plans.analysis import analyse, load_hourly_movement
from fleetpace.plans.enrichment import day_segments
from fleetpace.sources.partitioned import collect_partition_values
from fleetpace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_UNFINISHED = "unfinished"


def find_stale_days(warehouse: Warehouse) -> list[str]:
    """Return the days with ping files not covered by a completed refresh, without reading any ping data."""
    fingerprints = warehouse.pings.fingerprints(warehouse.pings.days())
    return [
        day
        for day, current in fingerprints.items()
        if (warehouse.refresh_ledger / day).read_text() != current
    ]


def refresh(
    warehouse: Warehouse,
    days: Iterable[str] | None = None,
    run_at: datetime | None = None,
    landed_before: datetime | None = None,
) -> list[str]:
    """Rebuild the segments and statistics for ``days`` (default: all stale days) and return those days.

    If ``landed_before`` is set, pings that missed the cutoff are excluded and their days remain stale. The new
    segments are read back once to compute both the per-line totals and the statistics.
    """
    days = find_stale_days(warehouse) if days is None else require_days(days)
    if not days:
        log.info("every day is up to date")
        return days
    # Compute fingerprints before reading, so a file that lands during the run leaves its day stale.
    fingerprints = warehouse.pings.fingerprints(days)
    for day in days:
        (warehouse.refresh_ledger / day).write_text(_UNFINISHED)

    cutoff = None if landed_before is None else timestamp_literal(landed_before)
    for day_batch in batch_days(days):
        with day_segments(warehouse, day_batch, cutoff) as segments:
            warehouse.segments.replace(segments.rows, day_batch)
        movement = load_hourly_movement(
            warehouse, day_batch, F.count("*").alias("segments")
        )
        totals = movement.groupBy(*LINE_KEY).agg(
            F.sum("segments").alias("segments"),
            total_km().alias("km"),
            total_hours().alias("hours"),
        )
        warehouse.segment_totals.replace(totals, day_batch)
        analyse(warehouse, day_batch, run_at, replace=True, movement=movement)
        for day in set(day_batch).difference(segments.incomplete_days):
            (warehouse.refresh_ledger / day).write_text(fingerprints[day])
    return days


def refresh_yesterday(
    warehouse: Warehouse, now: datetime, zone: str = CITY_ZONE
) -> str:
    """Rebuild and return the calendar day before ``now`` in ``zone``, using pings that landed before ``now``."""
    day = previous_day(now, zone)
    local_now = to_local_time(now, zone)
    refresh(warehouse, [day], run_at=local_now, landed_before=local_now)
    return day


def find_days_with_revised_weather(warehouse: Warehouse) -> list[str]:
    """Return the days where the weather for any segment's hour changed after analysis, without reading segments."""
    days = warehouse.segments.partitions(warehouse.store.table(VEH_STATS).partitions())
    digests = compute_hourly_digests(
        warehouse.weather.read_for_days(days)
    ).withColumnRenamed("digest", "current")
    revised = (
        warehouse.weather_met.read(days)
        .join(digests, "calendar_hour", "left")
        .filter("NOT digest <=> current")
    )
    days_without_digests = set(days).difference(warehouse.weather_met.partitions())
    return sorted(
        days_without_digests.union(collect_partition_values(revised, "service_day"))
    )


def refresh_weather(warehouse: Warehouse, run_at: datetime | None = None) -> list[str]:
    """Recompute the three weather tables from stored segments for days with revised weather."""
    if days := find_days_with_revised_weather(warehouse):
        analyse(warehouse, days, run_at, replace=True, weather_only=True)
    return days
