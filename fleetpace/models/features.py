"""Features shared by the predictive models. Examples have a numeric ``label`` and a boolean ``training`` column."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import is_rush_hour
from fleetpace.functions.measures import rain_flag, weather_band
from fleetpace.operators.skew import join_lookup
from fleetpace.session import run_concurrently, materialize

WEATHER_INPUTS = ("prcp", "coco")

_NUM_FOLDS = 5


def time_and_weather_features(timestamp: Column) -> list[Column]:
    """Return indicator features for the time of day and for the weather columns in :data:`WEATHER_INPUTS`."""
    is_night = ~F.hour(timestamp).between(6, 21)
    return [
        is_rush_hour(timestamp),
        is_night,
        rain_flag(),
        weather_band() == "average",
        weather_band() == "worst",
    ]


def numeric_features(features: Sequence[Column]) -> list[Column]:
    """Cast the features to double and fill nulls with 0."""
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric features into the ``features`` vector column that Spark ML estimators expect."""
    return array_to_vector(F.array(*features)).alias("features")


def fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    inputs: Sequence[Column],
) -> Column:
    """Fit ``estimator`` on the training examples and return its linear predictor over ``inputs`` as a column."""
    features = numeric_features(inputs)
    model = estimator.fit(
        examples.filter("training").select("label", feature_vector(features))
    )
    return sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ),
        F.lit(model.intercept),
    )


def compute_label_mean(examples: DataFrame) -> float | None:
    """Return the mean label of the training examples, or None if there are none."""
    return examples.filter("training").agg(F.avg("label")).first()[0]


def with_target_encoding(
    examples: DataFrame,
    groups: Mapping[str, Sequence[str]],
    global_mean: float,
    prior_weight: float,
    fold_by: Sequence[str],
) -> DataFrame:
    """Add a target-encoded column per named grouping: the group's mean training label minus ``global_mean``.

    This replaces one-hot encoding of lines or locations, whose cardinality grows with the data. Small groups are
    shrunk toward zero with a pseudocount of ``prior_weight``. Training examples are encoded out of fold, because
    leave-one-out encoding would leak their labels.
    """
    fold = F.when(
        F.col("training"), F.pmod(F.hash(*fold_by), F.lit(_NUM_FOLDS))
    ).otherwise(_NUM_FOLDS)
    residuals = [
        F.when(fold != held_out, F.col("label") - global_mean)
        for held_out in range(_NUM_FOLDS + 1)
    ]
    encodings = F.array(
        *(
            F.sum(residual) / (F.count(residual) + prior_weight)
            for residual in residuals
        )
    ).alias("_effects")
    lookups = [
        examples.filter("training").groupBy(*keys).agg(encodings)
        for keys in groups.values()
    ]
    materialized = run_concurrently(
        examples.sparkSession, *(partial(materialize, lookup) for lookup in lookups)
    )

    encoding = F.coalesce(F.col("_effects")[fold], F.lit(0.0))
    for (name, keys), lookup in zip(groups.items(), materialized):
        examples = (
            join_lookup(examples, lookup, keys, "left")
            .withColumn(name, encoding)
            .drop("_effects")
        )
    return examples
