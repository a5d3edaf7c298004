"""Queries that replay the input tables through a streaming job, stopping and restarting it halfway."""

from pyspark.sql import DataFrame, SparkSession

from fleetpace.operators.weather_series import CITY_STATION
from fleetpace.plans.weather import extract_weather
from fleetpace.queries.weather import EXTRACT_AT
from fleetpace.session import make_scratch_path
from fleetpace.sources.tables import load_table
from fleetpace.streaming.activity import LineActivity, WeatherExposure
from fleetpace.streaming.alerts import StuckTrackers
from fleetpace.streaming.feed import FeedLanding, FeedToExport
from fleetpace.streaming.positions import LatestPositions
from fleetpace.streaming.replay import ReplaySource, replay
from fleetpace.streaming.segments import LiveSegments
from fleetpace.streaming.sessions import VehicleSessions
from fleetpace.streaming.statistics import LiveVehicleStats


def _replay_pings(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(load_table(spark, data_dir, "pings"), "landed_at")


def stream_land_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously ingest the live feed and deduplicate its pings."""
    responses = ReplaySource(load_table(spark, data_dir, "feed_responses"), "polled_at")
    return replay(FeedLanding(spark, make_scratch_path(spark, "feed")), responses)


def feed_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed, enrich and analyse each day, and return the exported records."""
    job = FeedToExport(spark, make_scratch_path(spark, "warehouse"))
    observations = load_table(spark, data_dir, "station_observations")
    job.warehouse.weather.add(
        extract_weather(job.warehouse, observations, CITY_STATION, EXTRACT_AT)
    )
    return replay(
        job, ReplaySource(load_table(spark, data_dir, "feed_responses"), "polled_at")
    )


def stream_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each vehicle's distance and speed as its pings arrive. The output is append-only."""
    return replay(
        LiveSegments(spark, make_scratch_path(spark, "segments")),
        _replay_pings(spark, data_dir),
    )


def stream_veh_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily vehicle statistics as files arrive, with no limit on lateness."""
    return replay(
        LiveVehicleStats(spark, make_scratch_path(spark, "statistics")),
        _replay_pings(spark, data_dir),
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the last known position of every vehicle."""
    return replay(
        LatestPositions(spark, make_scratch_path(spark, "positions")),
        _replay_pings(spark, data_dir),
    )


def stream_line_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and vehicles per line in sliding ten-minute windows."""
    return replay(
        LineActivity(spark, make_scratch_path(spark, "activity")),
        _replay_pings(spark, data_dir),
    )


def stream_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ping and weather streams to report the conditions each line runs in."""
    observations = ReplaySource(
        load_table(spark, data_dir, "station_observations"), "observed_at"
    )
    return replay(
        WeatherExposure(spark, make_scratch_path(spark, "exposure")),
        _replay_pings(spark, data_dir),
        observations,
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pings to track when each vehicle starts and stops reporting."""
    return replay(
        VehicleSessions(spark, make_scratch_path(spark, "sessions")),
        _replay_pings(spark, data_dir),
    )


def stream_stuck_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a tracker repeatedly sends the same ping."""
    return replay(
        StuckTrackers(spark, make_scratch_path(spark, "alerts")),
        _replay_pings(spark, data_dir),
    )
