"""Data for the daily charts: three box plots, the speed histograms and the line ranking."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.measures import is_finite, weather_band
from fleetpace.operators.distributions import (
    box_plot_outliers,
    box_plot_summary,
    histogram,
    top_n_per_group,
)
from fleetpace.session import run_concurrently, materialize

TOP_LINES = 10
_DAY_KEYS = ["report_day"]
_DAY_BAND_KEYS = ["report_day", "band"]
_VEHICLE_KEYS = ["line", "vehicle_number", "brigade", "coco"]


def _valid_line_speeds(line_reports: DataFrame) -> DataFrame:
    return line_reports.filter(is_finite("avg_speed_line_mps"))


def _valid_distances(vehicle_reports: DataFrame) -> DataFrame:
    """Keep rows with a finite speed and distance. Every chart requires a speed, including the distance charts."""
    return vehicle_reports.filter(
        is_finite("avg_speed_kmph") & is_finite("total_dist_km")
    )


def speeds_with_weather_band(vehicle_reports: DataFrame) -> DataFrame:
    """Add the weather ``band`` and keep rows with a known condition and a finite speed, including zero."""
    return vehicle_reports.withColumn("band", weather_band()).filter(
        is_finite("avg_speed_kmph") & F.isnotnull("band")
    )


def line_speed_box(line_reports: DataFrame) -> DataFrame:
    """Compute daily box plot statistics for line speeds."""
    return box_plot_summary(
        _valid_line_speeds(line_reports), _DAY_KEYS, "avg_speed_line_mps"
    )


def speed_box_by_band(vehicle_reports: DataFrame) -> DataFrame:
    """Compute daily box plot statistics for vehicle speeds per weather band (best, average and worst)."""
    return box_plot_summary(
        speeds_with_weather_band(vehicle_reports), _DAY_BAND_KEYS, "avg_speed_kmph"
    )


def distance_box(vehicle_reports: DataFrame) -> DataFrame:
    """Compute daily box plot statistics for the distance per vehicle report row."""
    return box_plot_summary(
        _valid_distances(vehicle_reports), _DAY_KEYS, "total_dist_km"
    )


def speed_histograms(vehicle_reports: DataFrame) -> DataFrame:
    """Compute a ten-bin histogram of vehicle speeds per day and weather band."""
    return histogram(
        speeds_with_weather_band(vehicle_reports), _DAY_BAND_KEYS, "avg_speed_kmph"
    )


def line_mean_distance(vehicle_reports: DataFrame) -> DataFrame:
    """Compute the mean distance per vehicle report row for each day and non-null line."""
    reports_with_line = _valid_distances(vehicle_reports).filter("line IS NOT NULL")
    return reports_with_line.groupBy("report_day", "line").agg(
        F.avg("total_dist_km").alias("mean_dist_km")
    )


def top_lines(vehicle_reports: DataFrame, count: int = TOP_LINES) -> DataFrame:
    """Return each day's top ``count`` lines by :func:`line_mean_distance`, breaking ties by ascending line."""
    ranked = top_n_per_group(
        line_mean_distance(vehicle_reports),
        _DAY_KEYS,
        [F.desc("mean_dist_km"), "line"],
        count,
    )
    return ranked.select("report_day", "place", "line", "mean_dist_km")


def speed_outliers(vehicle_reports: DataFrame) -> DataFrame:
    """Return the vehicles that are outliers in :func:`speed_box_by_band`."""
    outliers = box_plot_outliers(
        speeds_with_weather_band(vehicle_reports), _DAY_BAND_KEYS, "avg_speed_kmph"
    )
    return outliers.select(
        *_DAY_BAND_KEYS,
        *_VEHICLE_KEYS,
        "avg_speed_kmph",
        "side",
        F.col("fence").alias("fence_kmph")
    )


def distance_outliers(vehicle_reports: DataFrame) -> DataFrame:
    """Return the vehicles that are outliers in :func:`distance_box`."""
    outliers = box_plot_outliers(
        _valid_distances(vehicle_reports), _DAY_KEYS, "total_dist_km"
    )
    return outliers.select(
        *_DAY_KEYS,
        *_VEHICLE_KEYS,
        "total_dist_km",
        "side",
        F.col("fence").alias("fence_km")
    )


def line_speed_outliers(line_reports: DataFrame) -> DataFrame:
    """Return the lines that are outliers in :func:`line_speed_box`."""
    outliers = box_plot_outliers(
        _valid_line_speeds(line_reports), _DAY_KEYS, "avg_speed_line_mps"
    )
    return outliers.withColumnRenamed("fence", "fence_mps")


def _to_long_format(
    figure: str,
    df: DataFrame,
    series_col: str | None = None,
    item_col: str | None = None,
) -> DataFrame:
    id_columns: dict[str, Column] = {
        "figure": F.lit(figure),
        "series": F.col(series_col) if series_col else F.lit("all"),
        "item_no": F.col(item_col) if item_col else F.lit(0),
    }
    values = {
        name: F.col(name).cast("double")
        for name in df.columns
        if name not in ("report_day", series_col, item_col)
    }
    return df.withColumns(id_columns | values).unpivot(
        ["report_day", *id_columns], list(values), "measure", "amount"
    )


def all_figures(line_reports: DataFrame, vehicle_reports: DataFrame) -> DataFrame:
    """Return the data for all five figures in long format, one row per value. Each report is read once."""
    columns = ("report_day", "line", "coco", "total_dist_km", "avg_speed_kmph")
    lines, vehicles = run_concurrently(
        line_reports.sparkSession,
        lambda: materialize(line_reports.select("report_day", "avg_speed_line_mps")),
        lambda: materialize(vehicle_reports.select(*columns)),
    )
    figures = run_concurrently(
        line_reports.sparkSession,
        lambda: _to_long_format("report_line_speed_box", line_speed_box(lines)),
        lambda: _to_long_format(
            "report_speed_box_by_band", speed_box_by_band(vehicles), "band"
        ),
        lambda: _to_long_format("report_distance_box", distance_box(vehicles)),
        lambda: _to_long_format(
            "report_speed_histograms", speed_histograms(vehicles), "band", "bin_no"
        ),
        lambda: _to_long_format(
            "report_top_lines", top_lines(vehicles), "line", "place"
        ),
    )
    return reduce(DataFrame.unionByName, figures)
