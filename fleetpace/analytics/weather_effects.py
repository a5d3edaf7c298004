"""Effects of weather on bus speed."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetpace.functions.clock import CITY_ZONE, HOUR_S, clock_time, period_number
from fleetpace.functions.geo import grid_cell
from fleetpace.functions.measures import kmph_where, overall_kmph, weather_band
from fleetpace.operators.statistics import LINE_KEY, travel_totals
from fleetpace.operators.weather_join import with_hourly_weather, with_latest_condition

FACTORS = ("prcp", "wspd", "temp_c", "coco")
MAP_CELLS_PER_DEGREE = 200


def line_hours(legs: DataFrame) -> DataFrame:
    """Aggregate legs per line and hour, with ``clock_s`` truncated to the start of the hour."""
    hour_s = (period_number("clock_s", HOUR_S) * HOUR_S).alias("clock_s")
    return legs.groupBy("line", hour_s).agg(
        F.count("*").alias("legs"),
        F.sum("delta_dist_m").alias("delta_dist_m"),
        F.sum("delta_time_s").alias("delta_time_s"),
    )


def _group_by_line_and_hour(legs: DataFrame, weather: DataFrame) -> GroupedData:
    hourly_totals = with_hourly_weather(line_hours(legs), weather, ["prcp"])
    return hourly_totals.groupBy("line", F.hour(clock_time("clock_s")))


def rain_effect(legs: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each line's wet and dry speed, using only hours of the day with both to control for rush hours."""
    comparable_hours = (
        _group_by_line_and_hour(legs, weather)
        .agg(
            kmph_where(F.col("prcp") > 0).alias("wet_kmph"),
            kmph_where(F.col("prcp") <= 0).alias("dry_kmph"),
        )
        .dropna(subset=["wet_kmph", "dry_kmph"])
    )
    line_speeds = comparable_hours.groupBy("line").agg(
        F.count("*").alias("hours_compared"),
        F.avg("wet_kmph").alias("wet_kmph"),
        F.avg("dry_kmph").alias("dry_kmph"),
    )
    return line_speeds.withColumn("speed_ratio", F.try_divide("wet_kmph", "dry_kmph"))


def rain_delay(legs: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate the vehicle hours lost to rain per line, relative to a dry-weather baseline.

    ``dry_pace_h`` is the time needed to cover the wet distance at the line's dry speed for the same hour of the day.
    Hours of the day with no dry-weather movement have no baseline and are excluded.
    """
    is_wet = F.col("prcp") > 0
    by_hour = _group_by_line_and_hour(legs, weather).agg(
        (F.sum(F.when(is_wet, F.col("delta_dist_m"))) / 1000).alias("wet_km"),
        (F.sum(F.when(is_wet, F.col("delta_time_s"))) / HOUR_S).alias("wet_h"),
        kmph_where(~is_wet).alias("dry_kmph"),
    )
    line_totals = (
        by_hour.filter("wet_h IS NOT NULL AND dry_kmph > 0")
        .groupBy("line")
        .agg(
            F.sum("wet_km").alias("wet_km"),
            F.sum("wet_h").alias("wet_h"),
            F.expr("sum(wet_km / dry_kmph)").alias("dry_pace_h"),
        )
    )
    return line_totals.withColumn("lost_h", F.col("wet_h") - F.col("dry_pace_h"))


def speed_correlations(legs: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between each line's hourly speed and each weather factor.

    The correlation is null if there are fewer than three hours of data or either variable is constant.
    """
    pairs = (
        with_hourly_weather(line_hours(legs), weather, FACTORS)
        .withColumn("speed", F.try_divide("delta_dist_m", "delta_time_s"))
        .unpivot(["line", "speed"], list(FACTORS), "factor", "level")
        .withColumn("speed", F.when(F.isnotnull("level"), F.col("speed")))
    )
    is_defined = F.expr(
        "count(level) >= 3 AND min(level) < max(level) AND min(speed) < max(speed)"
    )
    # Avoid corr(), which raises an error on a zero-variance group in ANSI mode.
    pearson = F.try_divide(
        F.covar_pop("speed", "level"), F.stddev_pop("speed") * F.stddev_pop("level")
    )
    return pairs.groupBy("line", "factor").agg(
        F.count("level").alias("n"), F.when(is_defined, pearson).alias("correlation")
    )


def zone_aligned_line_stats(
    segments: DataFrame, weather: DataFrame, zone: str = CITY_ZONE
) -> DataFrame:
    """Compute daily line totals per condition code, counting each segment exactly once in its actual UTC hour."""
    with_condition = with_latest_condition(segments, weather, zone)
    return with_condition.groupBy(*LINE_KEY, "coco").agg(
        F.count("*").alias("segments"), *travel_totals()
    )


def speed_grid(legs: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute speed per grid cell and weather band to show where weather slows traffic."""
    gridded_legs = with_hourly_weather(legs, weather, ["coco"]).withColumns(
        grid_cell(MAP_CELLS_PER_DEGREE)
    )
    return gridded_legs.groupBy(
        "cell_y", "cell_x", weather_band(unknown="unknown").alias("band")
    ).agg(
        F.count("*").alias("legs"),
        F.count_distinct("vehicle_number").alias("vehicles"),
        overall_kmph().alias("speed_kmph"),
    )
