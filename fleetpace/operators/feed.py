"""Parse JSON responses from the position feed. Malformed payloads never fail a job."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import format_day
from fleetpace.session import ScratchTable, temporary_setting

# Maps column names to the feed's JSON field names.
FEED_FIELD_NAMES = {
    "line": "Lines",
    "vehicle_number": "VehicleNumber",
    "brigade": "Brigade",
    "ping_time": "Time",
    "lat": "Lat",
    "lon": "Lon",
}
RESPONSE_KINDS = ("broken", "refused", "no_items", "good")

_ITEM_TYPE = "struct<{}>".format(
    ", ".join(f"`{field}`: variant" for field in FEED_FIELD_NAMES.values())
)


def extract_item_fields(item: Column) -> Column:
    """Extract the known fields from an element of ``result``; null if the element is not an object."""
    return F.try_variant_get(item, "$", _ITEM_TYPE)


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which the session's parser accepts duplicate keys, which are valid JSON."""
    return temporary_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``kind``, one of :data:`RESPONSE_KINDS`, and ``items``, the elements of the ``result`` array.

    Both this call and any action on its result must run inside :func:`allow_duplicate_json_keys`.
    """
    # The parser stops after the first value and ignores trailing text. Wrap the payload in an array with a
    # sentinel: it is a single complete value if and only if the sentinel is parsed as the second element.
    sentinel = F.xxhash64("payload")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_complete = F.try_variant_get("sealed", "$[1]", "bigint") == sentinel
    kind = (
        F.when(F.isnull("body"), "broken")
        .when(F.isnull("items"), "refused")
        .when(F.size("items") == 0, "no_items")
        .otherwise("good")
    )
    return (
        responses.withColumn("sealed", wrapped)
        .withColumn(
            "body",
            F.when(
                is_complete,
                F.try_variant_get("sealed", "$[0]", "struct<result: variant>"),
            ),
        )
        .withColumn("items", F.try_variant_get("body.result", "$", "array<variant>"))
        .select(*responses.columns, kind.alias("kind"), "items")
    )


def _extract_typed_field(column: str) -> Column:
    """Extract a field if it has the expected JSON type, without coercing between strings and numbers."""
    value = F.col("members")[FEED_FIELD_NAMES[column]]
    json_type = F.schema_of_variant(value)
    if column in ("lat", "lon"):
        is_number = json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL")
        return F.when(is_number, F.try_variant_get(value, "$", "double"))
    return F.when(json_type == "STRING", F.try_variant_get(value, "$", "string"))


def _explode_responses(responses: DataFrame) -> DataFrame:
    exploded = classify_responses(responses).select(
        "*", F.posexplode_outer("items").alias("item_no", "item")
    )
    has_no_items = F.isnull("item_no")
    reason = F.when(has_no_items, F.col("kind")).when(
        F.isnull("members"), "not_an_object"
    )
    raw = F.when(has_no_items, F.col("payload")).when(
        F.isnull("members"), F.to_json("item")
    )
    return (
        exploded.withColumn("members", extract_item_fields(F.col("item")))
        .select(
            "response_id",
            "item_no",
            format_day("polled_at").alias("service_day"),
            F.col("polled_at").alias("landed_at"),
            *(
                _extract_typed_field(column).alias(column)
                for column in FEED_FIELD_NAMES
            ),
            reason.alias("reason"),
            raw.alias("raw"),
        )
        .filter("reason IS DISTINCT FROM 'no_items'")
    )


def parse_feed_entries(responses: DataFrame, table: ScratchTable) -> DataFrame:
    """Parse responses into ``table``, with one row per item and one per ``broken`` or ``refused`` response.

    Position reports have a null ``reason``. All other rows contain the rejection reason and the ``raw`` text.
    """
    with allow_duplicate_json_keys(responses.sparkSession):
        return table.replace(_explode_responses(responses))
