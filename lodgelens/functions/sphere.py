"""Spherical geometry. Coordinates are in degrees, latitude first; distances are in kilometres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
"""The mean radius of the Earth."""
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
TOLERANCE = 1e-6
"""Relative tolerance applied to geometric bounds to absorb floating-point error."""

POSITION = ("latitude", "longitude")

Degrees = Column | str


def is_located(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Return whether both coordinates are non-null and within their valid ranges."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def haversine_km(lat1: Degrees, lon1: Degrees, lat2: Degrees, lon2: Degrees) -> Column:
    """Return the great-circle distance between two points; null if any coordinate is null."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    return arc_km(
        phi2 - phi1, F.radians(lon2) - F.radians(lon1), F.cos(phi1) * F.cos(phi2)
    )


def arc_km(delta_lat: Column, delta_lon: Column, cos_product: Column) -> Column:
    """Apply the haversine formula to deltas in radians and the product of the latitude cosines."""
    haversine = F.pow(F.sin(delta_lat / 2), 2) + cos_product * F.pow(
        F.sin(delta_lon / 2), 2
    )
    # For antipodal points, floating-point error can push the haversine above 1, where asin is NaN.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2)) * (
        2 * EARTH_RADIUS_KM
    )


def unit_vector(lat: Degrees, lon: Degrees) -> tuple[Column, Column, Column]:
    """Convert coordinates to (x, y, z) on the unit sphere, which avoids longitude wraparound."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def grid_cell(lat: Degrees, lon: Degrees, diameter_km: float) -> Column:
    """Return the point's grid cell. Any two points in a cell are at most ``diameter_km`` apart."""
    cell_size = chord_length(diameter_km) / math.sqrt(3) * (1 - TOLERANCE)
    axes = zip("xyz", unit_vector(lat, lon))
    return F.struct(*(F.floor(axis / cell_size).alias(name) for name, axis in axes))


def z_order(lat: str, lon: str) -> Column:
    """Return a Z-order sort key that clusters most nearby points, at about 4 cm resolution."""

    def spread_bits(coord_col: str) -> Column:
        quantized = F.floor((F.col(coord_col) + 180) * (2**30 / 360))
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return F.conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits(lat) * 2 + spread_bits(lon)


def bounding_box(lat: str, lon: str) -> list[Column]:
    """Return aggregates for a group's bounding box: ``south``, ``north``, ``west`` and ``east``."""
    return [
        F.min(lat).alias("south"),
        F.max(lat).alias("north"),
        F.min(lon).alias("west"),
        F.max(lon).alias("east"),
    ]


def enclosing_circle() -> dict[str, Column]:
    """Return a circle (``mid_lat``, ``mid_lon``, ``spread_km``) around a small ``bounding_box``."""
    lat = F.expr("(south + north) / 2")
    lon = F.expr("(west + east) / 2")
    corner_distances = [
        haversine_km(lat, lon, side, "east") for side in ("south", "north")
    ]
    return {"mid_lat": lat, "mid_lon": lon, "spread_km": F.greatest(*corner_distances)}
