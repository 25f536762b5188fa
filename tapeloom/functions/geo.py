"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.columns import ColumnOrName

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance in ``mi`` or ``km`` between two points given in degrees."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    phi1, lambda1, phi2, lambda2 = (
        F.radians(degrees) for degrees in (lat1, lon1, lat2, lon2)
    )
    haversine = (
        F.sin((phi2 - phi1) / 2) ** 2
        + F.cos(phi1) * F.cos(phi2) * F.sin((lambda2 - lambda1) / 2) ** 2
    )
    # Clamp to 1: for antipodal points, floating-point error can push the value outside the domain of asin.
    central_angle = 2 * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    return central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]
