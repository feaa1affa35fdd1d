"""Degree-minute-second position text to decimal degrees.

A position is written ``D'M'S.ssss``. The value is D + M/60 + S/3600 where
each part carries its own sign, so ``-10'30'0`` is -9.5 (the sign is on the
degrees only) and ``-10'-30'0`` is -10.5. Minutes of 60 or seconds above 60
are valid arithmetic. Parts after the third (a hemisphere letter, say) are
ignored. Text that does not have three numeric parts reads as null, so one
bad report never fails a job; such rows are quarantined instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpicture.functions.text import strip_whitespace

# One part: an optionally signed decimal number with surrounding white space.
_PART = r"(?U)^[\s\x1c-\x1f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[\s\x1c-\x1f]*$"


def _part_value(parts: Column, index: int) -> Column:
    # A part that does not match extracts '' (or null when missing), which casts to null.
    return F.regexp_extract(F.get(parts, index), _PART, 1).try_cast("double")


def dms_to_degrees(text: Column | str) -> Column:
    """Decimal degrees of a ``D'M'S`` text, or null when it cannot be read."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.split(c, "'")
    d, m, s = (_part_value(parts, i) for i in range(3))
    return d + m / F.lit(60.0) + s / F.lit(3600.0)


def with_decimal_coordinates(df: DataFrame, northing: str = "northing", easting: str = "easting") -> DataFrame:
    """Add ``northing_dd``, ``easting_dd`` and ``coords_valid``.

    A latitude outside [-90, 90] makes both values null; one that cannot be
    read leaves the longitude as it is. Each text is parsed
    once into a helper column; the range check and flags only read it.
    """
    parsed = df.withColumn("_lat", dms_to_degrees(northing)).withColumn("_lon", dms_to_degrees(easting))
    return with_checked_coordinates(parsed)


def with_checked_coordinates(parsed: DataFrame) -> DataFrame:
    """Turn parsed ``_lat`` / ``_lon`` helper columns into the final coordinate columns."""
    lat_ok = F.col("_lat").between(-90.0, 90.0)
    return (parsed
            .withColumn("northing_dd", F.when(lat_ok, F.col("_lat")))
            .withColumn("easting_dd", F.when(F.coalesce(lat_ok, F.lit(True)), F.col("_lon")))
            .withColumn("coords_valid", F.coalesce(lat_ok & F.col("_lon").isNotNull(), F.lit(False)))
            .drop("_lat", "_lon"))


def coordinate_reject_reason(northing: Column | str = "northing", easting: Column | str = "easting") -> Column:
    """First reason a position cannot be used, or null when it can.

    Reasons, in order: northing_missing, easting_missing, northing_unparsed,
    easting_unparsed, latitude_out_of_range.
    """
    n = F.col(northing) if isinstance(northing, str) else northing
    e = F.col(easting) if isinstance(easting, str) else easting
    lat = dms_to_degrees(n)
    lon = dms_to_degrees(e)

    def missing(c: Column) -> Column:
        return c.isNull() | (strip_whitespace(c) == "")

    return (F.when(missing(n), "northing_missing")
            .when(missing(e), "easting_missing")
            .when(lat.isNull(), "northing_unparsed")
            .when(lon.isNull(), "easting_unparsed")
            .when(~lat.between(-90.0, 90.0), "latitude_out_of_range"))
