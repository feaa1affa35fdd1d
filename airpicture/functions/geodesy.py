"""Distances and bearings between positions given in decimal degrees.

* ``geodesic_distance`` -- metres along the WGS-84 ellipsoid (Vincenty's
  inverse method, iterated to 1e-12 rad; nearly antipodal pairs, where it
  does not converge, by bisection on the starting azimuth), as a vectorised
  pandas UDF: the only geometry that leaves the JVM, fed in Arrow batches.
* ``haversine_distance`` -- metres on a sphere of the mean Earth radius, as
  built-in expressions (whole-stage codegen).
* ``initial_bearing`` -- initial great-circle course on a sphere, [0, 360).

Ellipsoidal and spherical lengths of the same path differ by the ratio of
the ellipsoid's radii of curvature to the sphere's radius, so for any pair
``ELLIPSOID_OVER_SPHERE_MIN <= geodesic / haversine <= ELLIPSOID_OVER_SPHERE_MAX``.
Radius and nearest-neighbour jobs use that bound to pre-filter pairs with
the cheap spherical distance before computing the exact one.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_B = WGS84_A * (1.0 - WGS84_F)
# Mean Earth radius (2a + b) / 3 in metres, the sphere of the spherical model.
SPHERE_RADIUS_M = 6371008.7714

_E2 = WGS84_F * (2.0 - WGS84_F)
# Extreme radii of curvature: meridional at the equator, prime vertical at a pole.
_M_MIN = WGS84_A * (1.0 - _E2)
_N_MAX = WGS84_A / np.sqrt(1.0 - _E2)
# Bounds of geodesic / haversine distance (0.99442 and 1.00449), widened by 1e-6.
ELLIPSOID_OVER_SPHERE_MIN = float(_M_MIN / SPHERE_RADIUS_M) - 1e-6
ELLIPSOID_OVER_SPHERE_MAX = float(_N_MAX / SPHERE_RADIUS_M) + 1e-6

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-12


def geodesic_distance_np(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Vincenty's inverse method on WGS-84, vectorised over NumPy arrays.

    Returns NaN for missing input and latitudes beyond +-90. The rare nearly
    antipodal pairs for which the iteration does not converge are solved by
    a search on the starting azimuth instead.
    """
    lat1 = np.asarray(lat1, dtype="float64")
    lon1 = np.asarray(lon1, dtype="float64")
    lat2 = np.asarray(lat2, dtype="float64")
    lon2 = np.asarray(lon2, dtype="float64")
    ok = (np.isfinite(lat1) & np.isfinite(lon1) & np.isfinite(lat2) & np.isfinite(lon2)
          & (np.abs(lat1) <= 90.0) & (np.abs(lat2) <= 90.0))
    lat1 = np.where(ok, lat1, 0.0)
    lat2 = np.where(ok, lat2, 0.0)
    dlon = np.where(ok, lon2 - lon1, 0.0)
    dlon = np.mod(dlon + 180.0, 360.0) - 180.0
    f = WGS84_F
    big_l = np.radians(dlon)
    phi1 = np.radians(lat1)
    phi2 = np.radians(lat2)
    u1 = np.arctan2((1.0 - f) * np.sin(phi1), np.cos(phi1))
    u2 = np.arctan2((1.0 - f) * np.sin(phi2), np.cos(phi2))
    sin_u1, cos_u1 = np.sin(u1), np.cos(u1)
    sin_u2, cos_u2 = np.sin(u2), np.cos(u2)

    def state(lam, su1, cu1, su2, cu2):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        t1 = cu2 * sin_lam
        t2 = cu1 * su2 - su1 * cu2 * cos_lam
        sin_sigma = np.sqrt(t1 * t1 + t2 * t2)
        cos_sigma = su1 * su2 + cu1 * cu2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        safe = sin_sigma != 0.0
        sin_alpha = np.where(safe, cu1 * cu2 * sin_lam / np.where(safe, sin_sigma, 1.0), 0.0)
        cos2_alpha = 1.0 - sin_alpha * sin_alpha
        nonequatorial = cos2_alpha != 0.0
        cos_2sm = np.where(nonequatorial,
                           cos_sigma - 2.0 * su1 * su2 / np.where(nonequatorial, cos2_alpha, 1.0),
                           0.0)
        return sin_sigma, cos_sigma, sigma, sin_alpha, cos2_alpha, cos_2sm

    # Iterate only the rows that have not converged yet.
    lam = big_l.copy()
    active = np.flatnonzero(ok)
    for _ in range(_MAX_ITERATIONS):
        if active.size == 0:
            break
        lam_a, l_a = lam[active], big_l[active]
        sin_sigma, cos_sigma, sigma, sin_alpha, cos2_alpha, cos_2sm = state(
            lam_a, sin_u1[active], cos_u1[active], sin_u2[active], cos_u2[active])
        c = f / 16.0 * cos2_alpha * (4.0 + f * (4.0 - 3.0 * cos2_alpha))
        lam_next = l_a + (1.0 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1.0 + 2.0 * cos_2sm * cos_2sm)))
        lam[active] = lam_next
        active = active[np.abs(lam_next - lam_a) >= _TOLERANCE]
    converged = ok.copy()
    converged[active] = False
    converged = converged & (np.abs(lam) <= np.pi)

    sin_sigma, cos_sigma, sigma, sin_alpha, cos2_alpha, cos_2sm = state(lam, sin_u1, cos_u1, sin_u2, cos_u2)
    u_sq = cos2_alpha * (WGS84_A ** 2 - WGS84_B ** 2) / (WGS84_B ** 2)
    big_a = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
    big_b = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
    delta_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4.0 * (
        cos_sigma * (-1.0 + 2.0 * cos_2sm * cos_2sm)
        - big_b / 6.0 * cos_2sm * (-3.0 + 4.0 * sin_sigma * sin_sigma) * (-3.0 + 4.0 * cos_2sm * cos_2sm)))
    s = WGS84_B * big_a * (sigma - delta_sigma)
    s = np.where(ok & converged, s, np.nan)
    stuck = ok & ~converged
    if stuck.any():
        s[stuck] = _distance_by_azimuth_search(lat1[stuck], lat2[stuck], dlon[stuck])
    return s


def _distance_by_azimuth_search(lat1, lat2, dlon, iterations: int = 100) -> np.ndarray:
    """Geodesic distance for nearly antipodal pairs, where Vincenty's iteration fails.

    The points are put in a canonical position (first point on or south of
    the equator and farther from it than the second, eastward longitude
    difference). On the auxiliary sphere, the longitude difference reached
    at the second point's latitude grows monotonically with the azimuth at
    the first point, so that azimuth is found by bisection; the distance
    then follows from the same series as Vincenty's method.
    """
    f = WGS84_F
    big_l = np.abs(np.radians(np.mod(dlon + 180.0, 360.0) - 180.0))
    b1 = np.arctan2((1.0 - f) * np.sin(np.radians(lat1)), np.cos(np.radians(lat1)))
    b2 = np.arctan2((1.0 - f) * np.sin(np.radians(lat2)), np.cos(np.radians(lat2)))
    swap = np.abs(b1) < np.abs(b2)
    b1, b2 = np.where(swap, b2, b1), np.where(swap, b1, b2)
    north = b1 > 0
    b1, b2 = np.where(north, -b1, b1), np.where(north, -b2, b2)
    # Two points on the equator: start an infinitesimal step south of it.
    b1 = np.where(b1 == 0.0, -1e-300, b1)
    sb1, cb1, sb2, cb2 = np.sin(b1), np.cos(b1), np.sin(b2), np.cos(b2)

    def reach(alpha1):
        sa1, ca1 = np.sin(alpha1), np.cos(alpha1)
        sin_alpha0 = sa1 * cb1
        cos2_alpha0 = ca1 * ca1 + (sa1 * sb1) ** 2
        sig1 = np.arctan2(sb1, ca1 * cb1)
        ca2 = np.sqrt(np.maximum(0.0, (ca1 * cb1) ** 2 + (cb2 * cb2 - cb1 * cb1))) / cb2
        sig2 = np.arctan2(sb2, ca2 * cb2)
        w1 = np.arctan2(sin_alpha0 * np.sin(sig1), np.cos(sig1))
        w2 = np.arctan2(sin_alpha0 * np.sin(sig2), np.cos(sig2))
        sig12 = np.arctan2(np.maximum(0.0, np.cos(sig1) * np.sin(sig2) - np.sin(sig1) * np.cos(sig2)),
                           np.cos(sig1) * np.cos(sig2) + np.sin(sig1) * np.sin(sig2))
        w12 = np.arctan2(np.sin(w2) * np.cos(w1) - np.cos(w2) * np.sin(w1),
                         np.cos(w2) * np.cos(w1) + np.sin(w2) * np.sin(w1))
        w12 = np.where(w12 < -np.pi / 2, w12 + 2.0 * np.pi, w12)
        c = f / 16.0 * cos2_alpha0 * (4.0 + f * (4.0 - 3.0 * cos2_alpha0))
        cos_2sm = np.cos(sig1 + sig2)
        lam = w12 - (1.0 - c) * f * sin_alpha0 * (sig12 + c * np.sin(sig12) * (
            cos_2sm + c * np.cos(sig12) * (-1.0 + 2.0 * cos_2sm * cos_2sm)))
        return lam, sig12, cos_2sm, cos2_alpha0

    lo = np.full(big_l.shape, 1e-15)
    hi = np.full(big_l.shape, np.pi - 1e-15)
    for _ in range(iterations):
        mid = (lo + hi) / 2.0
        short = reach(mid)[0] < big_l
        lo, hi = np.where(short, mid, lo), np.where(short, hi, mid)
    _, sigma, cos_2sm, cos2_alpha = reach((lo + hi) / 2.0)
    u_sq = cos2_alpha * (WGS84_A ** 2 - WGS84_B ** 2) / (WGS84_B ** 2)
    big_a = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
    big_b = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
    sin_sigma, cos_sigma = np.sin(sigma), np.cos(sigma)
    delta_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4.0 * (
        cos_sigma * (-1.0 + 2.0 * cos_2sm * cos_2sm)
        - big_b / 6.0 * cos_2sm * (-3.0 + 4.0 * sin_sigma * sin_sigma) * (-3.0 + 4.0 * cos_2sm * cos_2sm)))
    return WGS84_B * big_a * (sigma - delta_sigma)


def _geodesic_batch(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    return pd.Series(geodesic_distance_np(lat1.to_numpy(dtype="float64", na_value=np.nan),
                                          lon1.to_numpy(dtype="float64", na_value=np.nan),
                                          lat2.to_numpy(dtype="float64", na_value=np.nan),
                                          lon2.to_numpy(dtype="float64", na_value=np.nan)))


def _geodesic_lists(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    if lat1.empty:
        return lat1
    places = [np.concatenate(c.to_numpy()).astype("float64") for c in (lat1, lon1, lat2, lon2)]
    # Lists can be long, so their distances are computed some at a time.
    parts = [geodesic_distance_np(*(c[at:at + 100_000] for c in places)) for at in range(0, max(len(places[0]), 1), 100_000)]
    return pd.Series(np.split(np.concatenate(parts), np.cumsum(lat1.map(len))[:-1]), index=lat1.index)


# Ship this module's code with the UDF so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marked nondeterministic so the optimizer never copies it into a pushed-down
# filter, which would evaluate the same distance twice.
_geodesic_udf = F.pandas_udf(_geodesic_batch, DoubleType()).asNondeterministic()

_geodesic_lists_udf = F.pandas_udf(_geodesic_lists, ArrayType(DoubleType())).asNondeterministic()


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def geodesic_distance(lat1, lon1, lat2, lon2) -> Column:
    """Metres along the WGS-84 geodesic; null when it cannot be computed."""
    return _geodesic_udf(_c(lat1), _c(lon1), _c(lat2), _c(lon2))


def geodesic_distances(lat1, lon1, lat2, lon2) -> Column:
    """:func:`geodesic_distance` of lists of known positions; NaN where it cannot be computed."""
    return _geodesic_lists_udf(_c(lat1), _c(lon1), _c(lat2), _c(lon2))


def haversine_distance(lat1, lon1, lat2, lon2, radius: float = SPHERE_RADIUS_M) -> Column:
    """Great-circle metres on a sphere by the haversine formula."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2) - _c(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))


def initial_bearing(lat1, lon1, lat2, lon2) -> Column:
    """Initial great-circle course from point 1 to point 2, degrees in [0, 360).

    Equal points give 0.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dl = F.radians(_c(lon2) - _c(lon1))
    x = F.sin(dl) * F.cos(p2)
    y = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    deg = (F.degrees(F.atan2(x, y)) + F.lit(360.0)) % F.lit(360.0)
    same = (_c(lat1) == _c(lat2)) & (_c(lon1) == _c(lon2))
    return F.when(same, F.lit(0.0)).otherwise(deg)
