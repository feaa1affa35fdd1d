"""Altitude band, aspect angle and aspect class of a pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Altitude difference (observer minus contact) beyond which the contact is
# called high or low; within it the two are "co altitude".
ALTITUDE_BAND = 1000


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def altitude_band(observer_altitude, contact_altitude, threshold: int = ALTITUDE_BAND) -> Column:
    """'low' when the observer is more than ``threshold`` above the contact,
    'high' when more than ``threshold`` below, else 'co altitude'; null when
    either altitude is missing."""
    diff = _c(observer_altitude).cast("long") - _c(contact_altitude).cast("long")
    return (F.when(diff.isNull(), F.lit(None).cast("string"))
            .when(diff > threshold, "low")
            .when(diff < -threshold, "high")
            .otherwise("co altitude"))


def aspect_angle(bearing, heading) -> Column:
    """``|bearing - heading| mod 360``; not folded to 180 degrees.

    With the contact's heading, a contact flying straight away along the line
    of sight has angle 0 and is classed 'hot'. Null when the heading is null.
    """
    return F.abs(_c(bearing) - _c(heading).cast("double")) % F.lit(360.0)


def aspect_class(angle) -> Column:
    """hot <= 30 or >= 330; cold [150, 210]; beaming (30, 90] or [270, 330);
    flanking (90, 150) or (210, 270); unknown for a null or NaN angle."""
    a = _c(angle)
    return (F.when(a.isNull() | F.isnan(a), "unknown")
            .when((a <= 30) | (a >= 330), "hot")
            .when((a >= 150) & (a <= 210), "cold")
            .when(((a > 30) & (a <= 90)) | ((a >= 270) & (a < 330)), "beaming")
            .when(((a > 90) & (a < 150)) | ((a > 210) & (a < 270)), "flanking")
            .otherwise("unknown"))
