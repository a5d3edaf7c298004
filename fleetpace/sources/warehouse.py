"""All datasets that the daily jobs read and write."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetpace import schemas
from fleetpace.sources.folders import Location
from fleetpace.sources.formats import AVRO, CSV
from fleetpace.sources.partitioned import PartitionedTable
from fleetpace.sources.ping_archive import PingArchive
from fleetpace.sources.record_store import RecordStore
from fleetpace.sources.weather_files import WeatherFiles

FEED_REJECTS_SCHEMA = (
    "response_id bigint, item_no int, reason string, raw string, service_day string"
)
SEGMENT_TOTALS_SCHEMA = (
    "service_day string, line string, segments bigint, km double, hours double"
)
WEATHER_DIGESTS_SCHEMA = "calendar_hour bigint, digest bigint, service_day string"


@dataclass(frozen=True)
class Warehouse:
    """Dataset catalog. Use :meth:`at` for the standard layout and ``dataclasses.replace`` to override a location."""

    spark: SparkSession
    pings: PingArchive
    feed_quarantine: PartitionedTable
    segments: PartitionedTable
    segment_backups: PartitionedTable
    segment_totals: PartitionedTable
    weather: WeatherFiles
    weather_rejects: PartitionedTable
    weather_extracts: PartitionedTable
    weather_met: PartitionedTable
    store: RecordStore
    line_reports: PartitionedTable
    vehicle_reports: PartitionedTable
    refresh_ledger: Location

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return a warehouse with the standard layout under ``root``. Nothing is created until a job writes."""

        def make_table(
            subdir: str, schema: str, *partition_by: str, **options
        ) -> PartitionedTable:
            return PartitionedTable(
                spark, f"{root}/{subdir}", schema, partition_by, **options
            )

        # Segments are as numerous as pings and already evenly distributed, so skip the extra shuffle.
        segment_options = {"file_format": AVRO, "rebalance": False}
        return cls(
            spark=spark,
            pings=PingArchive(spark, f"{root}/pings"),
            feed_quarantine=make_table(
                "quarantine/feed", FEED_REJECTS_SCHEMA, "service_day"
            ),
            segments=make_table(
                "segments/main",
                schemas.SEGMENTS_SCHEMA,
                "service_day",
                **segment_options,
            ),
            segment_backups=make_table(
                "segments/backup",
                f"{schemas.SEGMENTS_SCHEMA}, run_stamp string",
                "service_day",
                "run_stamp",
                **segment_options,
            ),
            segment_totals=make_table(
                "segments/totals", SEGMENT_TOTALS_SCHEMA, "service_day", rebalance=False
            ),
            weather=WeatherFiles(spark, f"{root}/weather/yearly"),
            weather_rejects=make_table(
                "quarantine/weather",
                f"{schemas.WEATHER_EXTRACTS_SCHEMA}, reason string",
                "reason",
            ),
            weather_extracts=make_table(
                "weather/extracts",
                f"{schemas.WEATHER_HOURS_SCHEMA}, station string",
                "station",
                file_format=CSV,
                sort_by=["obs_date", "obs_hour"],
            ),
            weather_met=make_table(
                "weather/met", WEATHER_DIGESTS_SCHEMA, "service_day", rebalance=False
            ),
            store=RecordStore(spark, f"{root}/store"),
            line_reports=make_table(
                "reports/lines",
                schemas.LINE_REPORTS_SCHEMA,
                "report_day",
                file_format=CSV,
            ),
            vehicle_reports=make_table(
                "reports/vehicles",
                schemas.VEHICLE_REPORTS_SCHEMA,
                "report_day",
                file_format=CSV,
            ),
            refresh_ledger=Location(spark, f"{root}/refreshed"),
        )
