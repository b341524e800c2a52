"""Geographic distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two latitude/longitude structs, or null if a coordinate is missing."""
    delta_lat = F.radians(destination["latitude"] - origin["latitude"])
    delta_lon = F.radians(destination["longitude"] - origin["longitude"])
    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    haversine = F.sin(delta_lat / 2) ** 2 + cos_lat_product * F.sin(delta_lon / 2) ** 2
    # Floating-point error can push the haversine of antipodal points just above 1.
    central_angle = 2 * F.atan2(
        F.sqrt(haversine), F.sqrt(F.greatest(1 - haversine, F.lit(0.0)))
    )
    return F.nanvl(EARTH_RADIUS_KM * central_angle, F.lit(None))
