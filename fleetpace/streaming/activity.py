"""Ping and vehicle counts per line and time window, optionally joined with streaming weather data.

The state store counts pings per window, line and vehicle. Unlike a set of vehicles per line, this allows partial
aggregation before the shuffle and spreads a busy line across tasks. Spark does not support chained aggregations in
update mode, so the sink does the per-line rollup and persists the vehicle counts of open windows between batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import HOUR_S, MINUTE_S, clock_time, format_day
from fleetpace.operators.pings import MAX_INGESTION_DELAY_S, filter_fresh_pings
from fleetpace.operators.skew import join_lookup
from fleetpace.operators.weather_join import with_rain
from fleetpace.operators.weather_series import CITY_STATION
from fleetpace.session import materialize
from fleetpace.sources.partitioned import collect_partition_values
from fleetpace.streaming.carryover import DoubleBufferedState
from fleetpace.streaming.job import StreamingJob

_VEHICLE_WINDOW_KEY = ("vehicle_number", "line", "start_s")
_COUNTS_SCHEMA = "pings bigint, vehicles bigint"


def _format_hour_partition(timestamp: Column) -> Column:
    """Format a window start as its ``yyyyMMddHH`` partition value. A batch rewrites only the hours it changes."""
    return F.concat(
        format_day(timestamp), F.lpad(F.hour(timestamp).cast("string"), 2, "0")
    ).alias("hour")


class WindowedCounts(StreamingJob):
    """Base job for exact counts of fresh pings and distinct vehicles per window and line."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, length_s: int, slide_s: int):
        super().__init__(spark, folder)
        self.length_s = length_s
        self.slide_s = slide_s
        self.open_windows = DoubleBufferedState(
            spark,
            f"{folder}/open_windows",
            "vehicle_number string, line string, start_s bigint, pings bigint",
        )

    def count_per_vehicle(self, stream_df: DataFrame) -> DataFrame:
        """Return running ping counts per vehicle, line and window, with the window's ``hour`` partition.

        Only fresh pings reach the watermark, so a faulty tracker clock cannot advance it. They are at most ten
        minutes old on arrival, so none are dropped as late data either.
        """
        window = F.window(
            "event_time", f"{self.length_s} seconds", f"{self.slide_s} seconds"
        )
        return (
            filter_fresh_pings(stream_df)
            .withColumn("event_time", F.timestamp_seconds("clock_s"))
            .withWatermark("event_time", f"{MAX_INGESTION_DELAY_S + 1} seconds")
            .groupBy("vehicle_number", "line", window)
            .agg(F.count("*").alias("pings"))
            .withColumn("start_s", F.unix_seconds("window.start"))
            .select(
                *_VEHICLE_WINDOW_KEY,
                "pings",
                _format_hour_partition(clock_time("start_s")),
            )
        )

    def count_per_line(
        self, updates_df: DataFrame, hours: list[str], batch_no: int
    ) -> DataFrame:
        """Merge ``updates_df`` into the state and return per-line totals for open or updated windows in ``hours``."""
        combined_df = self.open_windows.received(batch_no).unionByName(
            updates_df.select(*_VEHICLE_WINDOW_KEY, "pings")
        )
        max_start_s = combined_df.agg(F.max("start_s")).first()[0] or 0
        vehicles_df = combined_df.groupBy(*_VEHICLE_WINDOW_KEY).agg(
            F.max("pings").alias("pings")
        )
        self.open_windows.hand_on(
            vehicles_df.filter(
                F.col("start_s") + self.length_s >= max_start_s - MAX_INGESTION_DELAY_S
            ),
            batch_no,
        )
        return (
            vehicles_df.groupBy(clock_time("start_s").alias("window_start"), "line")
            .agg(
                F.sum("pings").alias("pings"),
                F.count("vehicle_number").alias("vehicles"),
            )
            .withColumn("hour", _format_hour_partition(F.col("window_start")))
            .filter(F.col("hour").isin(hours))
        )


class LineActivity(WindowedCounts):
    """Counts over ten-minute windows sliding every five minutes, upserted from each window's first ping onward."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, length_s=10 * MINUTE_S, slide_s=5 * MINUTE_S)
        self.windows = self.table(
            "windows",
            f"window_start timestamp_ntz, line string, {_COUNTS_SCHEMA}, hour string",
            "hour",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.count_per_vehicle(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        updates_df = materialize(batch_df)
        if hours := collect_partition_values(updates_df, "hour"):
            self.windows.upsert(
                self.count_per_line(updates_df, hours, batch_no),
                ["window_start", "line"],
                hours,
            )

    def read(self) -> DataFrame:
        return self.windows.read().drop("hour")


class WeatherExposure(WindowedCounts):
    """Joins hourly line activity from the ping stream with hourly weather from the observation stream.

    Either stream may lag the other indefinitely, which a watermarked stream-stream join cannot handle. Both sides
    are persisted to tables instead, and the join is recomputed for the hours that change on either side.
    """

    def __init__(self, spark: SparkSession, folder: str, station: str = CITY_STATION):
        super().__init__(spark, folder, length_s=HOUR_S, slide_s=HOUR_S)
        self.station = station
        hour_ddl = "hour_start timestamp_ntz"
        conditions_ddl = "coco double, wind string"
        exposure_ddl = f"line string, {hour_ddl}, {_COUNTS_SCHEMA}, has_weather boolean, {conditions_ddl}, rain int"
        self.weather = self.table(
            "weather", f"{hour_ddl}, prcp double, {conditions_ddl}, day string", "day"
        )
        self.exposure = self.table("exposure", f"{exposure_ddl}, hour string", "hour")

    def transform(self, stream_df: DataFrame, observations_df: DataFrame) -> DataFrame:
        weather_df = observations_df.filter(F.col("station") == self.station).select(
            F.col("observed_at").alias("hour_start"),
            "prcp",
            "coco",
            "wind",
            _format_hour_partition(F.col("observed_at")),
        )
        return self.count_per_vehicle(stream_df).unionByName(
            weather_df, allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        updates_df = materialize(batch_df)
        hours = collect_partition_values(updates_df, "hour")
        if not hours:
            return
        days = sorted({hour[:-2] for hour in hours})
        observations_df = updates_df.filter("pings IS NULL").dropDuplicates(
            ["hour_start"]
        )
        self.weather.upsert(
            observations_df.withColumn("day", format_day("hour_start")),
            ["hour_start"],
            days,
        )
        weather_df = (
            self.weather.read(days).drop("day").withColumn("has_weather", F.lit(True))
        )
        counts_df = self.count_per_line(
            updates_df.filter("pings IS NOT NULL"), hours, batch_no
        )
        counts_df = counts_df.withColumnRenamed("window_start", "hour_start")

        def recompute_exposure(existing_df: DataFrame) -> DataFrame:
            # Counts never decrease, so the max of the existing and new values is the latest.
            grouped = (
                existing_df.select(*counts_df.columns)
                .unionByName(counts_df)
                .groupBy("line", "hour_start", "hour")
            )
            latest_df = grouped.agg(
                F.max("pings").alias("pings"), F.max("vehicles").alias("vehicles")
            )
            joined_df = join_lookup(latest_df, weather_df, ["hour_start"], "left")
            return with_rain(joined_df.fillna(False, ["has_weather"]))

        self.exposure.update(hours, recompute_exposure)

    def read(self) -> DataFrame:
        return self.exposure.read().drop("hour")
