"""Geospatial helpers for distances, service area bounds and grid cells."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpace.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Service area bounding box, in degrees. Positions outside it cannot come from the city's buses.
AREA_LAT = (51.0, 54.0)
AREA_LON = (19.0, 23.0)

# Metres per degree of longitude at the southern and northern edges of the service area.
WIDEST_LON_DEGREE_M, NARROWEST_LON_DEGREE_M = (
    METRES_PER_DEGREE * math.cos(math.radians(lat)) for lat in AREA_LAT
)
AREA_DIAMETER_M = math.hypot(
    (AREA_LAT[1] - AREA_LAT[0]) * METRES_PER_DEGREE,
    (AREA_LON[1] - AREA_LON[0]) * WIDEST_LON_DEGREE_M,
)

# (lat, prev_lat, lon, prev_lon) -> distance in metres.
DistanceFormula = Callable[[Column, Column, Column, Column], Column]


def equirectangular_m(
    lat: ColumnOrName, prev_lat: ColumnOrName, lon: ColumnOrName, prev_lon: ColumnOrName
) -> Column:
    """Return the equirectangular distance in metres between two positions, scaled at their mean latitude."""
    lat, prev_lat, lon, prev_lon = map(as_column, (lat, prev_lat, lon, prev_lon))
    dy = F.radians(lat - prev_lat)
    dx = F.radians(lon - prev_lon) * F.cos(F.radians((lat + prev_lat) / 2))
    return EARTH_RADIUS_M * F.sqrt(dx * dx + dy * dy)


def haversine_m(
    lat: ColumnOrName, prev_lat: ColumnOrName, lon: ColumnOrName, prev_lon: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres between two positions."""
    lat, prev_lat, lon, prev_lon = map(as_column, (lat, prev_lat, lon, prev_lon))
    lat_term = F.sin(F.radians(lat - prev_lat) / 2)
    lon_term = F.sin(F.radians(lon - prev_lon) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(lat)) * F.cos(F.radians(prev_lat)) * lon_term * lon_term
    )
    # Clamp to [0, 1]: floating-point error can push the value just outside the domain of asin(sqrt(x)).
    clamped = F.when(haversine < 0, 0.0).when(haversine > 1, 1.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(clamped))


def in_service_area(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether a position is within the service area bounds (inclusive)."""
    return as_column(lat).between(*AREA_LAT) & as_column(lon).between(*AREA_LON)


def grid_index(degrees: ColumnOrName, cells_per_degree: float) -> Column:
    """Return the grid row or column index for a coordinate in the service area."""
    return F.floor(as_column(degrees) * float(cells_per_degree)).try_cast("int")


def grid_cell(cells_per_degree: float, prefix: str = "") -> dict[str, Column]:
    """Derive ``cell_y`` and ``cell_x`` from ``lat`` and ``lon``. ``prefix`` applies to all four column names."""
    return {
        f"{prefix}cell_y": grid_index(f"{prefix}lat", cells_per_degree),
        f"{prefix}cell_x": grid_index(f"{prefix}lon", cells_per_degree),
    }
