"""Column expressions shared by every job (batch and streaming)."""

from airpicture.functions.classify import altitude_band, aspect_angle, aspect_class
from airpicture.functions.coords import (
    coordinate_reject_reason, dms_to_degrees, with_decimal_coordinates,
)
from airpicture.functions.geodesy import (
    ELLIPSOID_OVER_SPHERE_MAX, ELLIPSOID_OVER_SPHERE_MIN, SPHERE_RADIUS_M,
    geodesic_distance, geodesic_distance_np, haversine_distance, initial_bearing,
)
from airpicture.functions.text import callsign_key, tokens

__all__ = [
    "altitude_band", "aspect_angle", "aspect_class", "callsign_key",
    "coordinate_reject_reason", "dms_to_degrees", "with_decimal_coordinates",
    "ELLIPSOID_OVER_SPHERE_MAX", "ELLIPSOID_OVER_SPHERE_MIN", "SPHERE_RADIUS_M",
    "geodesic_distance", "geodesic_distance_np", "haversine_distance",
    "initial_bearing", "tokens",
]
