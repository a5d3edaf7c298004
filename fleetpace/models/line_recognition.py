"""Predict a vehicle's line from its GPS positions, to correct missing or wrong labels."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.functions.geo import grid_index
from fleetpace.functions.text import is_non_empty
from fleetpace.operators.skew import repartition_by_row_count, join_lookup
from fleetpace.operators.tracks import TRACK_KEY
from fleetpace.session import materialize, materialize_as_parquet

MIN_FIXES = 20

# Fine cells distinguish neighbouring streets, and coarse cells fill the gaps where training data is sparse.
CELLS_PER_DEGREE = (150, 600, 2400)

_LABELLED_TRACK_KEY = (*TRACK_KEY, "line")
_CELL_KEY = ("scale", "cell_y", "cell_x")


def _get_track_cells(fixes: DataFrame) -> DataFrame:
    """Return the distinct grid cells, at every scale, of each track with at least ``MIN_FIXES`` fixes."""
    cells = [
        F.struct(
            F.lit(scale).alias("scale"),
            grid_index("lat", scale).alias("cell_y"),
            grid_index("lon", scale).alias("cell_x"),
        )
        for scale in CELLS_PER_DEGREE
    ]
    with_counts = fixes.withColumn(
        "fixes", F.count("*").over(Window.partitionBy(*_LABELLED_TRACK_KEY))
    )
    return (
        with_counts.filter(F.col("fixes") >= MIN_FIXES)
        .select(*_LABELLED_TRACK_KEY, F.inline(F.array(*cells)))
        .distinct()
    )


def _find_dominant_line_per_cell(train_cells: DataFrame) -> DataFrame:
    """Return the line with the most tracks through each cell, weighted by its squared, smoothed share of the tracks."""
    repartitioned = repartition_by_row_count(
        train_cells, [*_CELL_KEY, "line"], train_cells.count()
    )
    track_counts = repartitioned.groupBy(*_CELL_KEY, "line").agg(
        F.count("*").alias("tracks")
    )
    return track_counts.groupBy(*_CELL_KEY).agg(
        F.expr("min_by(line, struct(-tracks, line))").alias("owner"),
        F.expr("pow(max(tracks) / (sum(tracks) + 1), 2)").alias("weight"),
    )


def recognise_lines(fixes: DataFrame, train_before: date) -> DataFrame:
    """Predict the line of every track on or after ``train_before``, training on the earlier labelled tracks.

    A track is a vehicle's fixes for one date and line label. Each of its cells casts a weighted vote for that cell's
    dominant line, so the cost is one lookup per cell regardless of how many lines share the city centre. A track with
    only unseen cells falls back to the line with the most training tracks.
    """
    track_cells = materialize_as_parquet(_get_track_cells(fixes))
    before_cutoff = F.col("track_date") < F.lit(train_before)
    train_cells = track_cells.filter(before_cutoff & is_non_empty("line"))
    most_common_line = (
        train_cells.groupBy("line")
        .agg(F.count_distinct(*TRACK_KEY).alias("tracks"))
        .agg(F.expr("min_by(line, struct(-tracks, line))"))
        .scalar()
    )
    votes = (
        join_lookup(
            track_cells.filter(~before_cutoff),
            materialize(_find_dominant_line_per_cell(train_cells)),
            _CELL_KEY,
            "left",
        )
        .groupBy(*_LABELLED_TRACK_KEY, "owner")
        .agg(F.round(F.coalesce(F.sum("weight"), F.lit(-1.0)), 9).alias("votes"))
    )
    predictions = votes.groupBy(*_LABELLED_TRACK_KEY).agg(
        F.expr("min_by(owner, struct(-votes, owner))").alias("winner")
    )
    return predictions.select(
        "vehicle_number",
        F.col("track_date").alias("fix_date"),
        "line",
        F.coalesce("winner", most_common_line).alias("predicted_line"),
    )
