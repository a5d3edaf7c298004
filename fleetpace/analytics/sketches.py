"""Archive-wide metrics computed from bounded-size summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.analytics.charts import speeds_with_weather_band
from fleetpace.functions.geo import grid_cell, in_service_area
from fleetpace.functions.measures import KMPH_PER_MPS
from fleetpace.operators.distributions import approximate_quantiles, box_plot_summary

SPEED_QUANTILES = {"p10_kmph": 0.1, "p50_kmph": 0.5, "p90_kmph": 0.9, "p99_kmph": 0.99}
BUSY_CELLS_PER_DEGREE = 200
BUSY_PER_MILLE = 3

# A sketch retains the 2**14 smallest hashes: exact up to that many vehicles, with about 0.8% error above that.
SKETCH_SIZE_LOG2 = 14
VEHICLE_SUMMARIES_SCHEMA = (
    "service_day string, line string, pings bigint, vehicles binary"
)


def line_speed_quantiles(legs: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Compute approximate quantiles of leg speed for each line."""
    speeds = legs.withColumn("kmph", F.col("speed_mps") * KMPH_PER_MPS)
    return approximate_quantiles(
        speeds, ["line"], "kmph", SPEED_QUANTILES, relative_error
    )


def overall_speed_box(
    vehicle_reports: DataFrame, relative_error: float = 0.0001
) -> DataFrame:
    """Compute box plot statistics of speed per weather band across all days.

    Whiskers and outliers are exact with respect to the approximate quartiles.
    """
    return box_plot_summary(
        speeds_with_weather_band(vehicle_reports),
        ["band"],
        "avg_speed_kmph",
        relative_error,
    )


def vehicle_summaries(pings: DataFrame) -> DataFrame:
    """Compute the ping count and a theta sketch of distinct vehicles per day and line."""
    # Hash the vehicle number first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("vehicle_number"), SKETCH_SIZE_LOG2)
    by_line = pings.filter("vehicle_number IS NOT NULL").groupBy("service_day", "line")
    return by_line.agg(F.count("*").alias("pings"), sketch.alias("vehicles"))


def active_vehicles(summaries: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per day and line, per day, per line and overall from :func:`vehicle_summaries`."""
    grain = F.lit(["day_line", "day", "line", "all"])[F.grouping_id()]
    vehicle_count = F.theta_sketch_estimate(
        F.theta_union_agg("vehicles", SKETCH_SIZE_LOG2)
    )
    cube = summaries.cube("service_day", "line").agg(
        grain.alias("grain"),
        F.sum("pings").alias("pings"),
        vehicle_count.alias("vehicles"),
    )
    return cube.select("grain", "service_day", "line", "pings", "vehicles")


def busiest_cells(pings: DataFrame, per_mille: float = BUSY_PER_MILLE) -> DataFrame:
    """Return the grid cells containing at least ``per_mille`` thousandths of all pings in the service area.

    The area has fewer than half a million cells, so exact per-cell counts are already bounded in size.
    """
    gridded_pings = pings.filter(in_service_area()).withColumns(
        grid_cell(BUSY_CELLS_PER_DEGREE)
    )
    cell_counts = gridded_pings.groupBy("cell_y", "cell_x").agg(
        F.count("*").alias("pings")
    )
    with_total = cell_counts.withColumn(
        "total_pings", cell_counts.agg(F.sum("pings")).scalar()
    )
    return with_total.filter(F.col("pings") * 1000 >= F.col("total_pings") * per_mille)
