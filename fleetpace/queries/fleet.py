"""Vehicle, line and network queries over cleaned tracks."""

from pyspark.sql import DataFrame, SparkSession

from fleetpace.analytics import (
    closures,
    encounters,
    lines,
    network,
    routes,
    sketches,
    track_forms,
    trackers,
    trips,
    vehicles,
)
from fleetpace.operators.tracks import build_track_fixes, track_legs
from fleetpace.session import make_scratch_path
from fleetpace.sources.partitioned import PartitionedTable
from fleetpace.sources.tables import (
    load_all_pings,
    load_pings_with_roadworks,
    load_table,
)


def _load_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "pings")


def plausible_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily line totals, excluding duplicates, GPS jumps and gaps, without splitting tracks at midnight."""
    return lines.plausible_line_stats(track_legs(_load_pings(spark, data_dir)))


def line_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's speed by hour of day."""
    return lines.hourly_speed(track_legs(_load_pings(spark, data_dir)))


def peak_fleet_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles required in the busiest 15-minute window per line and date."""
    return lines.peak_fleet(build_track_fixes(_load_pings(spark, data_dir)))


def line_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the headway and expected passenger wait time for each line."""
    return lines.headways(track_legs(_load_pings(spark, data_dir)))


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often buses on the same line bunch together."""
    return encounters.detect_bunching(track_legs(_load_pings(spark, data_dir)))


def brigade_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles signed on to the same line and brigade at the same time."""
    return encounters.find_brigade_conflicts(
        build_track_fixes(_load_pings(spark, data_dir))
    )


def vehicle_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vehicle's track into duties: continuous periods on one line and brigade."""
    return vehicles.detect_duties(_load_pings(spark, data_dir))


def standstill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when and where vehicles were stationary for at least three minutes."""
    return vehicles.detect_standstills(_load_pings(spark, data_dir))


def vehicle_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative distance per vehicle for maintenance planning."""
    return vehicles.odometer(track_legs(_load_pings(spark, data_dir)))


def gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-point GPS outliers in each vehicle's track."""
    return trackers.gps_spikes(_load_pings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting gaps for each vehicle and day."""
    return trackers.reporting_gaps(_load_pings(spark, data_dir))


def faulty_tracker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by anomaly score, based on GPS jumps, clock errors, duplicates and lost positions."""
    return trackers.tracker_scores(load_all_pings(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all vehicle tracks to aligned one-minute intervals."""
    return track_forms.resample(track_legs(_load_pings(spark, data_dir)))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each daily track so that every fix can be reconstructed to within 100 metres."""
    return track_forms.simplify(build_track_fixes(_load_pings(spark, data_dir)))


def line_termini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each line's termini from its layover locations."""
    return trips.line_termini(_load_pings(spark, data_dir))


def detect_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split duties into trips and layovers, with direction and running time per weather condition code."""
    return trips.detect_trips(
        _load_pings(spark, data_dir), load_table(spark, data_dir, "weather_hours")
    )


def trip_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and conservative running times per line, direction and weather band."""
    return trips.running_times(detect_trips(spark, data_dir))


def infer_route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each line's route as an ordered path with a speed profile."""
    return routes.route_shapes(_load_pings(spark, data_dir))


def terminus_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recovery time between an arrival at a terminus and the next departure, per line and weather band."""
    pings = load_pings_with_roadworks(spark, data_dir)
    weather = load_table(spark, data_dir, "weather_hours")
    return trips.layover_times(trips.detect_trips(pings, weather))


def route_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect detours, where a bus deviated from its line's usual route."""
    return routes.detect_deviations(load_pings_with_roadworks(spark, data_dir))


def street_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer street closures from the locations and hours in which several buses took a detour."""
    return closures.street_closures(route_deviations(spark, data_dir))


def interlined_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines that share vehicles, since delays can propagate between them."""
    return network.interlined_groups(_load_pings(spark, data_dir))


def standstill_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify termini and depots as connected areas where buses are mostly stationary."""
    return network.standstill_sites(track_legs(_load_pings(spark, data_dir)))


def travel_time_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel time from the busiest location to every other location."""
    return network.travel_times(track_legs(_load_pings(spark, data_dir)))


def approx_line_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per line over the full archive."""
    return sketches.line_speed_quantiles(track_legs(_load_pings(spark, data_dir)))


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and line, and use the sketches to estimate distinct vehicles at every grain."""
    summaries = PartitionedTable(
        spark,
        make_scratch_path(spark, "summaries"),
        sketches.VEHICLE_SUMMARIES_SCHEMA,
        ["service_day"],
    )
    summaries.overwrite(sketches.vehicle_summaries(_load_pings(spark, data_dir)))
    return sketches.active_vehicles(summaries.read())


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells that contain at least 0.3 percent of all pings."""
    return sketches.busiest_cells(_load_pings(spark, data_dir))
