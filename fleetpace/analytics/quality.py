"""Data quality metrics for the feed, the landed pings and the weather join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import (
    HOUR_S,
    after_day_end,
    parse_day,
    hour_number,
    hour_start,
    parse_timestamp,
)
from fleetpace.functions.geo import in_service_area
from fleetpace.functions.measures import rain_flag, total_hours, total_km, weather_band
from fleetpace.functions.text import is_non_empty
from fleetpace.operators.feed import (
    RESPONSE_KINDS,
    allow_duplicate_json_keys,
    classify_responses,
    extract_item_fields,
)
from fleetpace.operators.pings import union_pings, vehicle_date_keys
from fleetpace.operators.segments import VEHICLE_DAY
from fleetpace.operators.skew import (
    repartition_by_row_count,
    join_lookup,
    split_and_count,
    with_row_index,
)
from fleetpace.operators.statistics import LINE_KEY
from fleetpace.operators.tracks import MAX_LEG_S, MAX_SPEED_MPS
from fleetpace.operators.weather_join import (
    VALID_HOUR,
    key_by_calendar_hour,
    with_calendar_hour,
)
from fleetpace.operators.weather_series import build_hour_spine, get_latest_per_hour
from fleetpace.schemas import REPORT_COLUMNS
from fleetpace.session import materialize

# A day's first scheduled run starts this many minutes after the day ends, and misses data that arrives later.
FIRST_RUN_MINUTES = 10


def _vehicle_quality(pings: DataFrame) -> DataFrame:
    """Compute the :func:`ping_quality` counts per vehicle and service day."""
    reports = pings.groupBy("service_day", *REPORT_COLUMNS).agg(
        F.count("*").alias("pings"),
        F.count_if("drifted").alias("drifted"),
        F.count_if(
            F.col("landed_at") >= after_day_end("service_day", FIRST_RUN_MINUTES)
        ).alias("late"),
    )
    no_position = F.isnull("lat") | F.isnull("lon")
    issue_conditions = {
        "bad_time": F.isnull("time"),
        "off_day": F.col("time").cast("date") != parse_day("service_day"),
        "no_position": no_position,
        "outside_area": ~no_position & ~in_service_area(),
        "no_label": ~(
            is_non_empty("line")
            & is_non_empty("vehicle_number")
            & is_non_empty("brigade")
        ),
    }
    counts = {"repeats": F.col("pings") - 1} | {
        name: F.when(condition, F.col("pings")).otherwise(0)
        for name, condition in issue_conditions.items()
    }
    return (
        reports.withColumn("time", parse_timestamp("ping_time"))
        .withColumns(counts)
        .groupBy(*VEHICLE_DAY)
        .agg(
            F.sum("pings").alias("pings"),
            F.sum("drifted").alias("drifted"),
            F.isnotnull("vehicle_number").cast("int").alias("vehicles"),
            *(F.sum(name).alias(name) for name in (*counts, "late")),
        )
    )


def ping_quality(pings: DataFrame, drifted_pings: DataFrame) -> DataFrame:
    """Count pings per service day, in total and for each type of data quality issue."""
    all_pings = union_pings(
        pings.withColumn("drifted", F.lit(False)),
        drifted_pings.withColumn("drifted", F.lit(True)),
    )
    # Nearly all reports are distinct, so finding duplicates needs memory for each one. Oversized vehicle days skip the
    # repartition: partial aggregation merges their duplicates before the shuffle spreads them by the full report key.
    regular, oversized, ping_count = split_and_count(all_pings, VEHICLE_DAY)
    vehicle_counts = _vehicle_quality(
        repartition_by_row_count(regular, VEHICLE_DAY, ping_count)
    )
    if oversized is not None:
        vehicle_counts = vehicle_counts.unionByName(_vehicle_quality(oversized))
    count_columns = vehicle_counts.drop(*VEHICLE_DAY).columns
    return vehicle_counts.groupBy("service_day").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def feed_health(responses: DataFrame) -> DataFrame:
    """Count feed responses by kind and the positions returned per clock hour, including hours with no responses."""
    position_count = F.size(
        F.filter("items", lambda item: extract_item_fields(item).isNotNull())
    )
    counts = {
        "responses": F.count("*"),
        **{kind: F.count_if(F.col("kind") == kind) for kind in RESPONSE_KINDS},
        "positions": F.sum(F.when(F.isnotnull("items"), position_count)),
    }
    with allow_duplicate_json_keys(responses.sparkSession):
        by_hour = classify_responses(responses).groupBy(
            hour_number("polled_at").alias("hour_no")
        )
        hours = materialize(
            by_hour.agg(*(count.alias(name) for name, count in counts.items()))
        )
    all_hours = (
        build_hour_spine(hours.select("hour_no"))
        .join(hours, "hour_no", "left")
        .fillna(0, list(counts))
    )
    return all_hours.select(hour_start("hour_no").alias("hour_start"), *counts)


def with_validation_verdict(pings: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each ping's first rejection reason, or ``ok``.

    Among valid pings with the same vehicle and time, across service days, one is ``ok`` and the rest are
    ``duplicate``. Invalid pings skip the duplicate check and are not shuffled.
    """
    reject_reason = (
        F.when(F.isnull("vehicle_number"), "no_vehicle")
        .when(parse_timestamp("ping_time").isNull(), "bad_time")
        .when(F.isnull("lat") | F.isnull("lon"), "no_position")
        .when(~in_service_area(), "outside_area")
    )
    sort_order = [
        F.asc_nulls_last(name)
        for name in ("lat", "lon", "line", "brigade", "landed_at", "service_day")
    ]
    ranked = with_row_index(
        pings.filter(reject_reason.isNull()),
        ["vehicle_number", "ping_time"],
        sort_order,
        "preferred",
        vehicle_date_keys(),
    )
    valid = ranked.withColumn(
        "verdict", F.when(F.col("preferred") == 0, "ok").otherwise("duplicate")
    ).drop("preferred")
    return valid.unionByName(
        pings.withColumn("verdict", reject_reason).filter("verdict IS NOT NULL")
    )


def weather_coverage(pings: DataFrame, weather: DataFrame) -> DataFrame:
    """Report whether the weather join drops, keeps or fans out the pings of each service day and hour."""
    ping_counts = (
        pings.groupBy(
            "service_day", hour_number(parse_timestamp("ping_time")).alias("hour_no")
        )
        .agg(F.count("*").alias("pings"))
        .withColumn("hour_start", hour_start("hour_no"))
    )
    weather_counts = (
        key_by_calendar_hour(weather)
        .groupBy("calendar_hour")
        .agg(F.count("*").alias("weather_rows"))
    )
    joined = join_lookup(
        with_calendar_hour(ping_counts, "hour_start"),
        weather_counts,
        ["calendar_hour"],
        "left",
    )
    return joined.fillna(0, ["weather_rows"]).selectExpr(
        "service_day",
        "hour_start",
        "pings",
        "weather_rows",
        "pings * weather_rows AS joined_rows",
        "CASE weather_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'single' ELSE 'repeated' END AS coverage",
    )


def inflated_totals(segments: DataFrame) -> DataFrame:
    """Measure how much stored distance comes from GPS jumps and how much time from reporting gaps, per day and line.

    A jump is a move at over 30 m/s, or with zero or unknown duration. A reporting gap lasts over five minutes.
    """
    is_jump = F.isnull("delta_time_s") | (
        F.col("delta_dist_m") > MAX_SPEED_MPS * F.col("delta_time_s")
    )
    is_gap = F.col("delta_time_s") > MAX_LEG_S
    totals = segments.groupBy(*LINE_KEY).agg(
        total_km().alias("total_dist_km"),
        (F.sum(F.when(is_jump, F.col("delta_dist_m"))) / 1000).alias("jump_dist_km"),
        total_hours().alias("total_time_h"),
        (F.sum(F.when(is_gap, F.col("delta_time_s"))) / HOUR_S).alias("silent_time_h"),
    )
    return totals.fillna(0.0).withColumns(
        {
            "jump_share": F.try_divide("jump_dist_km", "total_dist_km"),
            "silent_share": F.try_divide("silent_time_h", "total_time_h"),
        }
    )


def weather_revisions(extracts: DataFrame) -> DataFrame:
    """Measure how much weather readings differ from the latest extract for the same hour, by age in days.

    ``age_days`` is the extract date minus the observation date, so it is negative for forecasts. The result shows
    how long to wait before a day's weather statistics are final.
    """
    readings = extracts.filter(VALID_HOUR).select(
        "obs_date", "obs_hour", "extracted_at", "temp_c", "prcp", "coco"
    )
    latest = get_latest_per_hour(extracts).selectExpr(
        "obs_date",
        "obs_hour",
        *(f"{name} AS latest_{name}" for name in readings.columns[2:]),
    )
    joined = join_lookup(readings.distinct(), latest, ["obs_date", "obs_hour"])
    return (
        joined.filter("extracted_at < latest_extracted_at")
        .groupBy(F.datediff("extracted_at", "obs_date").alias("age_days"))
        .agg(
            F.count("*").alias("readings"),
            F.expr("avg(abs(temp_c - latest_temp_c))").alias("temp_error_c"),
            F.count_if(rain_flag("prcp") != rain_flag("latest_prcp")).alias(
                "rain_changed"
            ),
            F.count_if(
                ~weather_band("coco").eqNullSafe(weather_band("latest_coco"))
            ).alias("band_changed"),
        )
    )
