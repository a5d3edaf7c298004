"""Queries that compute segments and daily statistics directly from the input tables.

Queries that persist their results upsert into ``store``, which defaults to a new store in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace import layouts
from fleetpace.analytics.quality import inflated_totals
from fleetpace.functions.geo import haversine_m
from fleetpace.layouts import FIELDS, Layout
from fleetpace.operators import statistics
from fleetpace.operators.records import with_row_key
from fleetpace.operators.segments import PREVIOUS_POSITION, to_segments
from fleetpace.operators.weather_join import join_weather, with_rain
from fleetpace.plans.analysis import to_store_records
from fleetpace.plans.views import query_views
from fleetpace.queries.staging import ANALYSIS_RUN_AT, PING_TABLES
from fleetpace.session import materialize, make_scratch_path
from fleetpace.sources.record_store import RecordStore
from fleetpace.sources.tables import load_all_pings, load_table

RAIN_DISTANCE_SQL = """
    SELECT service_day, line,
           sum(vehicle_brigades) AS vehicle_brigades,
           coalesce(sum(total_dist_km), 0) AS total_dist_km,
           coalesce(sum(rain_dist_km), 0) AS rain_dist_km
    FROM (
        SELECT service_day, line, 1 AS vehicle_brigades, total_dist_km, NULL AS rain_dist_km FROM veh_stats
        UNION ALL
        SELECT service_day, line, 0, NULL, total_dist_km FROM bus_weather_rain_stats WHERE rain = 1
    )
    GROUP BY service_day, line
"""


def _compute_vehicle_weather_stats(
    spark: SparkSession, data_dir: str, condition: str | None = None
) -> DataFrame:
    segments = to_segments(load_all_pings(spark, data_dir))
    if condition is None:
        return statistics.vehicle_stats(segments)
    return statistics.vehicle_weather_stats(
        segments, load_table(spark, data_dir, "weather_hours"), condition
    )


def _upsert_statistics(
    stats: DataFrame, layout: Layout, data_dir: str, store: RecordStore | None
) -> DataFrame:
    """Upsert statistics and return all input rows, including those with duplicate row keys."""
    spark = stats.sparkSession
    materialized_stats = materialize(stats)
    # The segments are never persisted, so record a glob matching both ping tables as the source.
    source = F.lit(f"{data_dir}/{{{','.join(PING_TABLES)}}}.parquet")
    store = store or RecordStore(spark, make_scratch_path(spark, "store"))
    store.upsert(
        layout, to_store_records(materialized_stats, layout, ANALYSIS_RUN_AT, source)
    )
    key_columns = {FIELDS[name].column for name in layout.key}
    ordered_keys = [name for name in stats.columns if name in key_columns]
    return with_row_key(materialized_stats, layout).select(
        *ordered_keys,
        "row_key",
        *(name for name in stats.columns if name not in ordered_keys),
    )


def veh_stats(
    spark: SparkSession, data_dir: str, store: RecordStore | None = None
) -> DataFrame:
    """Upsert daily distance, time and average speed per vehicle, line and brigade."""
    return _upsert_statistics(
        _compute_vehicle_weather_stats(spark, data_dir),
        layouts.VEH_STATS,
        data_dir,
        store,
    )


def line_stats(
    spark: SparkSession, data_dir: str, store: RecordStore | None = None
) -> DataFrame:
    """Upsert daily distance, time and speed per line."""
    return _upsert_statistics(
        statistics.line_stats(_compute_vehicle_weather_stats(spark, data_dir)),
        layouts.LINE_STATS,
        data_dir,
        store,
    )


def bus_weather_stats(
    spark: SparkSession, data_dir: str, store: RecordStore | None = None
) -> DataFrame:
    """Upsert daily totals per vehicle and weather condition code."""
    return _upsert_statistics(
        _compute_vehicle_weather_stats(spark, data_dir, "coco"),
        layouts.BUS_WEATHER_STATS,
        data_dir,
        store,
    )


def bus_weather_wind_stats(
    spark: SparkSession, data_dir: str, store: RecordStore | None = None
) -> DataFrame:
    """Upsert daily totals per vehicle and wind class."""
    return _upsert_statistics(
        _compute_vehicle_weather_stats(spark, data_dir, "wind"),
        layouts.BUS_WEATHER_WIND_STATS,
        data_dir,
        store,
    )


def bus_weather_rain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per vehicle and rain flag."""
    return _compute_vehicle_weather_stats(spark, data_dir, "rain")


def bus_weather_line_stats(
    spark: SparkSession, data_dir: str, store: RecordStore | None = None
) -> DataFrame:
    """Upsert daily distance and vehicle averages per line and rain flag."""
    line_rain_stats = statistics.line_rain_stats(
        _compute_vehicle_weather_stats(spark, data_dir, "rain")
    )
    return _upsert_statistics(
        line_rain_stats, layouts.BUS_WEATHER_LINE_STATS, data_dir, store
    )


def line_stats_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each line's daily distance and time comes from GPS jumps and reporting gaps."""
    return inflated_totals(to_segments(load_all_pings(spark, data_dir)))


def enrich_custom_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segments using haversine as a custom distance function."""
    return to_segments(load_table(spark, data_dir, "pings"), distance=haversine_m).drop(
        *PREVIOUS_POSITION
    )


def segment_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join segments to hourly weather and add a rain flag."""
    segments = to_segments(load_table(spark, data_dir, "pings"))
    weather = load_table(spark, data_dir, "weather_hours").select(
        "obs_date", "obs_hour", "prcp", "coco", "wind"
    )
    segment_deltas = segments.select(
        *statistics.VEHICLE_KEY, "ping_time", "delta_time_s", "delta_dist_m"
    )
    return with_rain(join_weather(segment_deltas, weather)).drop("obs_date", "obs_hour")


def sql_views_rain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the analyst SQL views for each line's daily distance traveled in rain."""
    segments = to_segments(load_table(spark, data_dir, "pings"))
    return query_views(
        segments, load_table(spark, data_dir, "weather_hours"), RAIN_DISTANCE_SQL
    )
