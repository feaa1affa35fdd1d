"""Tracks from raw feed files, which carry no unit id.

Each aircraft is followed from file to file by what it is called and how far
it can have flown. Only sightings of equal coalition, type and callsign can
belong together, so Spark deals them out by these and each task walks through
its sightings in time order. It holds the tracks of the last minute only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpicture.functions.geodesy import (
    ELLIPSOID_OVER_SPHERE_MAX,
    SPHERE_RADIUS_M,
    geodesic_distance,
    geodesic_distance_np,
)
from airpicture.sources.feed import INT_FIELDS, TEXT_FIELDS, snapshot_time

IDENTITY = ["server", "coalition", "type", "callsign"]
LONGEST_GAP_S = 60
FASTEST_MPS = 400.0
METRES_PER_DEGREE = 110_000.0  # of latitude, rounded down


def sightings(parsed: DataFrame) -> DataFrame:
    """One row per aircraft seen in a file: lines of a file that repeat each other count once."""
    placed = parsed.where(F.col("northing_dd").isNotNull() & F.col("easting_dd").isNotNull())
    timed = placed.withColumn("seconds", F.unix_seconds(snapshot_time("file_name"))).where(F.col("seconds").isNotNull())
    return timed.groupBy("server", "file_name", "seconds", *TEXT_FIELDS, *INT_FIELDS).agg(
        F.min("line_id").alias("line_id"), F.first("northing_dd").alias("lat"), F.first("easting_dd").alias("lon"))


def _surely_within(lat1: float, lon1: float, lat2: float, lon2: float, metres: float) -> bool:
    """Whether the cheap spherical distance alone proves two positions to be so near."""
    a, b = radians(lat1), radians(lat2)
    h = sin((b - a) / 2) ** 2 + cos(a) * cos(b) * sin(radians(lon2 - lon1) / 2) ** 2
    return 2 * SPHERE_RADIUS_M * asin(min(1.0, sqrt(h))) * ELLIPSOID_OVER_SPHERE_MAX <= metres


def _near_pairs(tracks: np.ndarray, seen: np.ndarray, seconds: int) -> list[tuple[int, int]]:
    """Positions of tracks and sightings that may belong together, closest first.

    Rows of ``tracks`` are latitude, longitude, time and id, those of ``seen``
    latitude, longitude and id. Distances are compared to the micrometre.
    """
    order = np.argsort(tracks[:, 0], kind="stable")
    reach = FASTEST_MPS * LONGEST_GAP_S / METRES_PER_DEGREE
    low, high = (np.searchsorted(tracks[order, 0], seen[:, 0] + d, side) for d, side in ((-reach, "left"), (reach, "right")))
    count = high - low
    s = np.repeat(np.arange(len(seen)), count)
    t = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)]
    distance = np.round(geodesic_distance_np(tracks[t, 0], tracks[t, 1], seen[s, 0], seen[s, 1]), 6)
    fits = distance <= FASTEST_MPS * (seconds - tracks[t, 2])
    s, t, distance = s[fits], t[fits], distance[fits]
    best = np.lexsort((seen[s, 2], tracks[t, 3], distance))
    return list(zip(t[best].tolist(), s[best].tolist(), strict=True))


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Continue or start a track with each sighting; rows come sorted by identity, time and file."""
    rows = chain.from_iterable(b.itertuples(index=False, name=None) for b in batches)
    names = ["line_id", "file_name", "track_id", "point", "lat", "lon", "prev_lat", "prev_lon"]
    out = []
    for _, same in groupby(rows, key=lambda r: r[:4]):
        tracks = []  # track id, points so far, latitude, longitude, time
        for (seconds, file_name), group in groupby(same, key=lambda r: r[4:6]):
            seen = [r[6:] for r in group]
            tracks = [t for t in tracks if seconds - t[4] <= LONGEST_GAP_S]
            found = {}
            if len(tracks) == len(seen) == 1 and _surely_within(*tracks[0][2:4], *seen[0][1:], FASTEST_MPS * (seconds - tracks[0][4])):
                found, tracks = {0: tracks[0]}, []
            elif tracks:
                # Ids are ranked, as large ones don't fit a double.
                rank = {i: n for n, i in enumerate(sorted(t[0] for t in tracks))}
                at = np.array([(t[2], t[3], t[4], rank[t[0]]) for t in tracks], float)
                taken = set()
                for t, s in _near_pairs(at, np.array([(lat, lon, n) for n, (_, lat, lon) in enumerate(seen)], float), seconds):
                    if s not in found and t not in taken:
                        found[s] = tracks[t]
                        taken.add(t)
                tracks = [t for n, t in enumerate(tracks) if n not in taken]
            for n, (line_id, lat, lon) in enumerate(seen):
                track_id, point, *before = found.get(n, (line_id, 0, None, None, None))
                tracks.append((track_id, point + 1, lat, lon, seconds))
                out.append((line_id, file_name, track_id, point + 1, lat, lon, *before[:2]))
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=names)
                out = []
    yield pd.DataFrame(out, columns=names)


def feed_tracks(parsed: DataFrame) -> DataFrame:
    """The track of every sighting and its place there, with the distance from the previous one.

    A sighting continues the closest free track of its server, coalition, type
    and callsign that was last seen up to a minute ago, if an aircraft can have
    flown that far. Otherwise it starts a track, named by its line.
    """
    order = [*IDENTITY, "seconds", "file_name", "line_id"]
    dealt = sightings(parsed).select(*order, "lat", "lon").repartition(*IDENTITY).sortWithinPartitions(*order)
    followed = dealt.mapInPandas(_follow, "line_id long, file_name string, track_id long, point int, lat double, lon double, "
                                          "prev_lat double, prev_lon double")
    distance = F.when(F.col("point") > 1, geodesic_distance("prev_lat", "prev_lon", "lat", "lon"))
    return followed.select("line_id", "file_name", "track_id", "point", distance.alias("distance"))
