"""Enrichment job that builds each day's segment dataset from its position files."""

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetpace.days import batch_days, require_days
from fleetpace.functions.geo import DistanceFormula, equirectangular_m
from fleetpace.operators.segments import (
    VEHICLE_DAY,
    compact_coordinates,
    parse_reports,
    restore_coordinates,
    with_movement,
    with_previous_position,
)
from fleetpace.operators.skew import GroupSizes
from fleetpace.session import ScratchTable, limit_read_partition_size
from fleetpace.sources.folders import ManagedDirectory
from fleetpace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Compressed position data expands about eightfold when a task sorts it in memory.
_TASK_FILE_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class EnrichmentRun:
    """Result of a run: the days written as main datasets, and those written as backups because one already existed."""

    run_stamp: str
    rows: int
    main_days: list[str]
    backup_days: list[str]


def _is_late_arrival(landed_before: Column) -> Column:
    return (F.col("landed_at") >= landed_before).eqNullSafe(True)


@dataclass(frozen=True)
class DaySegments:
    """Segments for a set of days. ``incomplete_days`` lists the days whose late-arriving pings were excluded."""

    reports: DataFrame
    sizes: GroupSizes
    distance: DistanceFormula
    incomplete_days: list[str]

    @property
    def rows(self) -> DataFrame:
        return self.as_of(None, self.distance)

    def as_of(
        self, landed_before: Column | None, distance: DistanceFormula
    ) -> DataFrame:
        """Build segments from reports that landed before the cutoff (requires ``landed_at``), or from all if None."""
        reports = (
            self.reports
            if landed_before is None
            else self.reports.filter(~_is_late_arrival(landed_before))
        )
        return with_movement(
            with_previous_position(reports.drop("landed_at"), self.sizes), distance
        )


def _sort_by_vehicle(reports: DataFrame) -> DataFrame:
    """Sort reports within partitions, temporarily casting ``service_day`` to int to halve that column's memory use."""
    with_int_day = reports.withColumn("service_day", F.col("service_day").cast("int"))
    sorted_reports = with_int_day.sortWithinPartitions(*VEHICLE_DAY, "ping_time")
    return sorted_reports.withColumn(
        "service_day", F.lpad(F.col("service_day").cast("string"), 8, "0")
    )


@contextmanager
def day_segments(
    warehouse: Warehouse,
    days: Iterable[str],
    landed_before: Column | None = None,
    distance: DistanceFormula = equirectangular_m,
    keep_landing_times: bool = False,
) -> Iterator[DaySegments]:
    """Yield segments built from the archived pings for ``days``, as of ``landed_before`` if given.

    The result is valid only inside the ``with`` block. The archive is decoded once into a columnar scratch table, which
    makes skew detection cheap. Each partition is sorted by vehicle to compress well both on disk and in the shuffle.
    """
    pings = warehouse.pings.read(days)
    late_metrics = None
    if landed_before is not None:
        late_metrics = Observation()
        is_late = _is_late_arrival(landed_before)
        late_days = F.collect_set(F.when(is_late, F.col("service_day")))
        pings = pings.observe(
            late_metrics, F.array_join(late_days, " ").alias("days")
        ).filter(~is_late)
    parsed = (
        parse_reports(pings, "landed_at")
        if keep_landing_times
        else parse_reports(pings)
    )
    with closing(ScratchTable()) as scratch_table, limit_read_partition_size(
        warehouse.spark, _TASK_FILE_BYTES
    ):
        reports = restore_coordinates(
            scratch_table.replace(compact_coordinates(_sort_by_vehicle(parsed)))
        )
        incomplete_days = late_metrics.get["days"].split() if late_metrics else []
        yield DaySegments(
            reports, GroupSizes.of(reports, VEHICLE_DAY), distance, incomplete_days
        )


def enrich(
    warehouse: Warehouse,
    days: Iterable[str],
    run_at: datetime | None = None,
    landed_before: Column | None = None,
    distance: DistanceFormula = equirectangular_m,
    decoded: DaySegments | None = None,
) -> EnrichmentRun:
    """Write the segments for one or more days without overwriting existing datasets.

    Each day is staged and then published with a move that fails if the destination exists, so concurrent runs
    are also safe. If a day's main dataset already exists, the output is saved as a backup under this run's stamp,
    which the analysis job does not read. To replace a day, use :mod:`fleetpace.plans.refresh`.

    To share one scan of the same files across several runs, pass ``decoded``: the result of an open
    :func:`day_segments` context that covers all ``days`` and has ``keep_landing_times`` enabled.
    """
    days = require_days(days)
    run_stamp = f"{run_at or datetime.now():%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    main_table = warehouse.segments
    backup_table = warehouse.segment_backups
    row_count, main_days, backup_days = 0, [], []
    for batch in batch_days(days):
        staging_dir = ManagedDirectory(
            warehouse.spark, f"{main_table.path}/_run_{run_stamp}"
        )
        staging_table = replace(main_table, path=staging_dir.path)
        write_metrics = Observation()
        with ExitStack() as stack:
            if decoded:
                segments = decoded.as_of(landed_before, distance).filter(
                    F.col("service_day").isin(batch)
                )
            else:
                segments = stack.enter_context(
                    day_segments(warehouse, batch, landed_before, distance)
                ).rows
            staging_table.append(
                segments.observe(write_metrics, F.count("*").alias("rows"))
            )
        row_count += write_metrics.get["rows"]
        for day in staging_table.partitions():
            partition = f"service_day={day}"
            backup_path = f"{backup_table.partition_path(day)}/run_stamp={run_stamp}"
            if staging_dir.publish(partition, main_table.partition_path(day)):
                main_days.append(day)
            else:
                log.warning(
                    "segments exist for %s; keeping this run's in the backup %s",
                    day,
                    backup_path,
                )
                staging_dir.publish(partition, backup_path)
                backup_days.append(day)
        staging_dir.remove()
    log.info("enriched %d rows of %d day(s)", row_count, len(days))
    return EnrichmentRun(run_stamp, row_count, main_days, backup_days)
