"""Run the jobs and named queries on bus positions and hourly weather."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpace import schemas
from fleetpace.days import to_local_time, require_days
from fleetpace.functions.clock import CITY_ZONE, timestamp_literal
from fleetpace.functions.geo import equirectangular_m, haversine_m
from fleetpace.layouts import LAYOUTS
from fleetpace.operators.records import fetch_records, preview_records
from fleetpace.operators.weather_series import CITY_STATION
from fleetpace.plans import (
    analysis,
    enrichment,
    landing,
    refresh,
    reporting,
    store_transfer,
    takeover,
    views,
    weather,
)
from fleetpace.queries.catalog import get_named_queries
from fleetpace.session import build_session
from fleetpace.sources.foreign_csv import read_weather_csv
from fleetpace.sources.warehouse import Warehouse
from fleetpace.streaming import (
    activity,
    alerts,
    feed,
    positions,
    segments,
    sessions,
    statistics,
)

Handler = Callable[[SparkSession, Namespace], DataFrame | None]

_DISTANCE_FORMULAS = {"equirectangular": equirectangular_m, "haversine": haversine_m}

# Each live job with the schemas of its input streams.
_STREAMING_JOBS = {
    "feed": (feed.FeedLanding, [schemas.FEED_RESPONSES_SCHEMA]),
    "daily": (feed.FeedToExport, [schemas.FEED_RESPONSES_SCHEMA]),
    "segments": (segments.LiveSegments, [schemas.PINGS_SCHEMA]),
    "statistics": (statistics.LiveVehicleStats, [schemas.PINGS_SCHEMA]),
    "positions": (positions.LatestPositions, [schemas.PINGS_SCHEMA]),
    "activity": (activity.LineActivity, [schemas.PINGS_SCHEMA]),
    "exposure": (
        activity.WeatherExposure,
        [schemas.PINGS_SCHEMA, schemas.STATION_OBSERVATIONS_SCHEMA],
    ),
    "sessions": (sessions.VehicleSessions, [schemas.PINGS_SCHEMA]),
    "stuck-trackers": (alerts.StuckTrackers, [schemas.PINGS_SCHEMA]),
}


def _land(spark: SparkSession, args: Namespace) -> None:
    """Archive the position reports in raw feed answers."""
    responses = spark.read.schema(schemas.FEED_RESPONSES_SCHEMA).parquet(args.responses)
    landing.ingest_responses(Warehouse.at(spark, args.root), responses)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Turn days of pings into segments. A day that already has them gets a backup."""
    enrichment.enrich(
        Warehouse.at(spark, args.root),
        args.days,
        distance=_DISTANCE_FORMULAS[args.distance],
    )


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Upsert the five statistics tables for days whose segments are stored."""
    analysis.analyse(Warehouse.at(spark, args.root), args.days)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the given days, or all days with new files."""
    refresh.refresh(Warehouse.at(spark, args.root), args.days or None)


def _refresh_yesterday(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the previous calendar day."""
    refresh.refresh_yesterday(Warehouse.at(spark, args.root), args.now, args.zone)


def _refresh_weather(spark: SparkSession, args: Namespace) -> None:
    """Restate the weather statistics of the days whose weather has been revised."""
    refresh.refresh_weather(Warehouse.at(spark, args.root))


def _import_archive(spark: SparkSession, args: Namespace) -> None:
    """Take over an existing installation's segment and weather folders."""
    takeover.import_archive(
        Warehouse.at(spark, args.root), args.segments, args.weather, args.zone
    )


def _extract_weather(spark: SparkSession, args: Namespace) -> None:
    """Write a station's last seven days and its forecast as a CSV."""
    observations = spark.read.schema(schemas.STATION_OBSERVATIONS_SCHEMA).parquet(
        args.observations
    )
    weather.extract_weather(
        Warehouse.at(spark, args.root),
        observations,
        args.station,
        to_local_time(args.now, "UTC"),
    )


def _merge_weather(spark: SparkSession, args: Namespace) -> None:
    """Merge a CSV download into the yearly weather files."""
    extracted_at = timestamp_literal(to_local_time(args.now, "UTC"))
    download = read_weather_csv(spark, args.download).withColumn(
        "extracted_at", extracted_at
    )
    weather.merge_extracts(Warehouse.at(spark, args.root), download)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the line and vehicle CSV reports of days whose segments are stored."""
    warehouse = Warehouse.at(spark, args.root)
    reporting.write_reports(
        warehouse,
        warehouse.segments.read(args.days),
        warehouse.weather.read_for_days(args.days),
    )


def _import_reports(spark: SparkSession, args: Namespace) -> None:
    """Take over daily line and vehicle reports from CSV files that another tool wrote."""
    reporting.import_reports(Warehouse.at(spark, args.root), args.lines, args.vehicles)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the numbers behind the charts of published days."""
    return reporting.report_figures(Warehouse.at(spark, args.root), args.days)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer SQL over the views of the given days' segments, weather and statistics."""
    warehouse = Warehouse.at(spark, args.root)
    return views.query_views(
        warehouse.segments.read(args.days),
        warehouse.weather.read_for_days(args.days),
        args.statement,
    )


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Load a dump of text cells into the typed store."""
    cells = spark.read.schema(schemas.STORED_CELLS_SCHEMA).parquet(args.cells)
    store_transfer.migrate_cells(cells, Warehouse.at(spark, args.root).store)


def _dump(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the records under a key prefix into text cells, for a bulk load into a wide-column store."""
    return store_transfer.dump_cells(Warehouse.at(spark, args.root).store, args.prefix)


def _cells_under_prefix(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.cells:
        return spark.read.schema(schemas.STORED_CELLS_SCHEMA).parquet(args.cells)
    return _dump(spark, args)


def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch one table's records under a key prefix."""
    records = fetch_records(
        _cells_under_prefix(spark, args), LAYOUTS[args.table], args.prefix
    )
    return preview_records(records, args.first) if args.first else records


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export all tables' records under a key prefix as JSON Lines."""
    store_transfer.export_json(
        _cells_under_prefix(spark, args), args.prefix, args.folder
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a live job on folders into which Parquet files arrive."""
    job, input_schemas = _STREAMING_JOBS[args.job]
    if len(args.inboxes) != len(input_schemas):
        raise SystemExit(f"the job {args.job} reads {len(input_schemas)} folder(s)")
    streams = [
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", args.files_per_batch)
        .parquet(inbox)
        for schema, inbox in zip(input_schemas, args.inboxes)
    ]
    job(spark, args.folder).run(*streams, every=args.every)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return get_named_queries()[args.name](spark, args.data_dir)


def day(text: str) -> str:
    """An argument that must be a real ``yyyyMMdd`` date."""
    return require_days([text])[0]


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per handler, described by the handler's docstring."""
    parser = argparse.ArgumentParser(prog="fleetpace", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    rooted, clocked, printed, keyed = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    rooted.add_argument("--root", required=True, help="the warehouse folder")
    clocked.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the clock, in ISO format",
    )
    printed.add_argument(
        "--out",
        help="write all rows to this new Parquet folder instead of showing the first",
    )
    origin = keyed.add_mutually_exclusive_group(required=True)
    origin.add_argument("--root", help="read the store of this warehouse")
    origin.add_argument("--cells", help="read this Parquet dump of text cells")

    def command(
        handler: Handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    command(_land, rooted).add_argument(
        "responses", help="Parquet table of feed answers"
    )
    enrich = command(_enrich, rooted)
    enrich.add_argument(
        "--distance", choices=_DISTANCE_FORMULAS, default="equirectangular"
    )
    analyse = command(_analyse, rooted)
    command(_refresh, rooted).add_argument("days", nargs="*", type=day)
    command(_refresh_yesterday, rooted, clocked).add_argument(
        "--zone", default=CITY_ZONE
    )
    command(_refresh_weather, rooted)
    archive = command(_import_archive, rooted)
    archive.add_argument("segments", help="folder of Avro datasets named yyyyMMdd.avro")
    archive.add_argument("weather", help="folder of files named yyyy/yyyy.csv")
    archive.add_argument(
        "--zone",
        default="UTC",
        help="the session time zone in which the segments were written",
    )

    extract = command(_extract_weather, rooted, clocked)
    extract.add_argument("observations", help="Parquet table of station observations")
    extract.add_argument("--station", default=CITY_STATION)
    command(_merge_weather, rooted, clocked).add_argument(
        "download", help="CSV file or folder with a header"
    )

    publish = command(_publish, rooted)
    report = command(_report, rooted, printed)
    sql = command(_sql, rooted, printed)
    sql.add_argument("statement")
    for daily in (enrich, analyse, publish, report, sql):
        daily.add_argument("days", nargs="+", type=day)
    imported = command(_import_reports, rooted)
    for report_kind in ("--lines", "--vehicles"):
        imported.add_argument(
            report_kind,
            nargs="+",
            default=[],
            help="files or folders with their day in the name",
        )

    command(_migrate, rooted).add_argument("cells", help="Parquet dump of text cells")
    command(_dump, rooted, printed).add_argument("prefix")
    fetch = command(_fetch, keyed, printed)
    fetch.add_argument("table", choices=LAYOUTS)
    fetch.add_argument("prefix")
    fetch.add_argument("--first", type=int, help="only this many records, in key order")
    export = command(_export, keyed)
    export.add_argument("prefix")
    export.add_argument("folder")

    stream = command(_stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("folder", help="where the job keeps its checkpoint and tables")
    stream.add_argument("inboxes", nargs="+")
    stream.add_argument(
        "--every",
        help="batch interval such as '1 minute'; without it, stop when no file is left",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        default=10_000,
        help="further files wait for the next batch",
    )

    query = command(_query, printed)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Check the arguments, and only then start Spark and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.handler(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)
