"""SQL views that expose intermediate analysis tables to analysts."""

from pyspark.sql import DataFrame

from fleetpace.operators.statistics import vehicle_stats, vehicle_weather_stats
from fleetpace.operators.weather_join import join_weather, with_rain


def register_views(segments: DataFrame, weather: DataFrame) -> list[str]:
    """Register the temporary views in the session and return their names. Views are evaluated lazily."""
    joined = join_weather(segments, weather)
    views = {
        "segments": segments,
        "weather": weather,
        "veh_stats": vehicle_stats(segments),
        "bus_weather": joined,
        "bus_weather_rain": with_rain(joined),
        "bus_weather_rain_stats": vehicle_weather_stats(segments, weather, "rain"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def query_views(segments: DataFrame, weather: DataFrame, sql: str) -> DataFrame:
    """Run a SQL query against the views created by :func:`register_views`."""
    register_views(segments, weather)
    return segments.sparkSession.sql(sql)
