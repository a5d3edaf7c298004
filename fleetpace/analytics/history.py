"""Analytics over the full history of daily reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import parse_day
from fleetpace.functions.measures import is_finite, weather_band
from fleetpace.operators.distributions import top_n_per_group

BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3
SLOWDOWN_RATIO = 0.85


def _filter_finite_totals(vehicle_reports: DataFrame) -> DataFrame:
    return vehicle_reports.filter(
        is_finite("total_dist_km") & is_finite("total_time_h")
    )


def distance_rollup(vehicle_reports: DataFrame) -> DataFrame:
    """Roll up distance, time and speed by week, line and weather band, with subtotals and a grand total."""
    day = parse_day("report_day")
    base_totals = (
        _filter_finite_totals(vehicle_reports)
        .groupBy(
            F.date_sub(day, F.weekday(day)).alias("week_start"),
            "line",
            weather_band(unknown="unknown").alias("band"),
        )
        .agg(
            F.count("*").alias("report_rows"),
            F.sum("total_dist_km").alias("dist_km"),
            F.sum("total_time_h").alias("time_h"),
        )
    )
    grain = (
        F.when(F.grouping("week_start") == 1, "all")
        .when(F.grouping("line") == 1, "week")
        .when(F.grouping("band") == 1, "week_line")
        .otherwise("week_line_band")
    )
    keys = ("week_start", "line", "band")
    measures = ("report_rows", "dist_km", "time_h")
    rolled_up = base_totals.rollup(*keys).agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in measures)
    )
    return rolled_up.select(
        "grain", *keys, *measures, F.try_divide("dist_km", "time_h").alias("speed_kmph")
    )


def line_speed_trend(line_reports: DataFrame) -> DataFrame:
    """Compare each line's daily speed with its median over the previous seven days and flag sudden slowdowns."""
    daily_speeds = (
        line_reports.filter("line IS NOT NULL AND avg_speed_line_mps > 0")
        .filter(is_finite("avg_speed_line_mps"))
        .groupBy("line", "report_day")
        .agg(F.avg("avg_speed_line_mps").alias("speed_mps"))
    )
    # Each window partition has one row per day, regardless of how many reports the line had.
    baseline_window = (
        Window.partitionBy("line")
        .orderBy(F.unix_date(parse_day("report_day")))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline = {
        "baseline_days": F.count("*").over(baseline_window),
        "baseline_mps": F.percentile("speed_mps", 0.5).over(baseline_window),
    }
    is_slowdown = F.expr(
        f"baseline_days >= {MIN_BASELINE_DAYS} AND speed_mps < {SLOWDOWN_RATIO} * baseline_mps"
    )
    return daily_speeds.withColumns(baseline).withColumn("slowdown", is_slowdown)


def slowest_vehicles(vehicle_reports: DataFrame, count: int = 3) -> DataFrame:
    """Return each line's ``count`` slowest vehicles across all days, along with the line's overall speed."""
    vehicles = (
        _filter_finite_totals(vehicle_reports)
        .filter(
            "line IS NOT NULL AND vehicle_number IS NOT NULL AND total_dist_km > 0 AND total_time_h > 0"
        )
        .groupBy("line", "vehicle_number")
        .agg(
            F.sum("total_dist_km").alias("dist_km"),
            F.sum("total_time_h").alias("time_h"),
        )
        .withColumn("speed_kmph", F.try_divide("dist_km", "time_h"))
    )
    lines = vehicles.groupBy("line").agg(
        F.try_divide(F.sum("dist_km"), F.sum("time_h")).alias("line_speed_kmph")
    )
    slowest = top_n_per_group(
        vehicles, ["line"], [F.round("speed_kmph", 6), "vehicle_number"], count
    )
    return slowest.join(lines, "line").select(
        "line", "place", "vehicle_number", "time_h", "speed_kmph", "line_speed_kmph"
    )
