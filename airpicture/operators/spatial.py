"""Spatial pruning: radius joins without forming every pair.

Positions are placed on the unit sphere. Two points whose spherical
distance is at most ``d`` are within chord ``c = 2 sin(d / 2R)`` of each
other, so with a grid of cells of side ``2c`` a point can only reach its own
cell and, per axis, the neighbour whose boundary lies within ``c``. Each
probe row is copied into those few neighbour cells (one to eight, two on
average per axis) and joined on (snapshot, cell) with the build side, which
is placed in its own cell only. Every pair inside the radius therefore
meets exactly once, whatever the latitude (poles) or longitude (the
antimeridian). Survivors are then checked with the spherical bound and
finally the exact ellipsoidal distance. A crowded cell is salted like a
crowded snapshot in the pairing join.

The radius is one number for all rows, or a column that both sides share and are
joined on: rows of each radius then have a grid of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpicture.functions.geodesy import (
    ELLIPSOID_OVER_SPHERE_MIN, SPHERE_RADIUS_M, geodesic_distance, geodesic_distance_np, haversine_distance,
)
from airpicture.llm.components import merge_roots
from airpicture.session import materialise
from airpicture.operators.pairs import (
    HOT_SNAPSHOT_ROWS, PAIR_COLUMNS, TASK_PAIRS, hot_key_salts, salted_snapshot_join, side, tasks_for, with_geometry,
    with_spherical_distance,
)
from airpicture.operators.units import usable

# Two red units within five nautical miles belong to the same picture group.
GROUP_LINK_M = 9260.0
# Red reports above which the groups of one snapshot are found by several tasks.
CROWDED_REDS = 1000


def _chord(radius_m: float | Column) -> float | Column:
    angle = radius_m / (ELLIPSOID_OVER_SPHERE_MIN * SPHERE_RADIUS_M)
    if isinstance(angle, Column):
        return F.when(angle >= math.pi, 2.0).otherwise(F.greatest(2.0 * F.sin(angle / 2.0), F.lit(1e-12)))
    return 2.0 if angle >= math.pi else max(2.0 * math.sin(angle / 2.0), 1e-12)


def _xyz(lat: str, lon: str):
    p, l_ = F.radians(F.col(lat)), F.radians(F.col(lon))
    return F.cos(p) * F.cos(l_), F.cos(p) * F.sin(l_), F.sin(p)


def with_home_cell(df: DataFrame, lat: str, lon: str, radius_m: float | Column) -> DataFrame:
    """Add the grid cell (``cx``, ``cy``, ``cz``) a position falls in."""
    width = 2.0 * _chord(radius_m)
    x, y, z = _xyz(lat, lon)
    return (df.withColumn("cx", F.floor(x / width)).withColumn("cy", F.floor(y / width))
            .withColumn("cz", F.floor(z / width)))


def with_reach_cells(df: DataFrame, lat: str, lon: str, radius_m: float | Column) -> DataFrame:
    """One row per grid cell a position can reach within ``radius_m``."""
    c = _chord(radius_m)
    width = 2.0 * c
    out = df
    for name, coord in zip(("cx", "cy", "cz"), _xyz(lat, lon)):
        home = F.floor(coord / width)
        low = coord - home * width < c
        high = (home + 1) * width - coord < c
        steps = F.filter(F.array(F.lit(0), F.when(low, F.lit(-1)), F.when(high, F.lit(1))),
                         lambda s: s.isNotNull())
        out = (out.withColumn("_home", home).withColumn("_steps", steps)
               .withColumn("_step", F.explode("_steps"))
               .withColumn(name, F.col("_home") + F.col("_step"))
               .drop("_home", "_steps", "_step"))
    return out


def near_candidates(observers: DataFrame, contacts: DataFrame, radius: float | str, keys: tuple[str, ...] = ("snapshot_id",),
                    hot_rows: int = HOT_SNAPSHOT_ROWS, copy_observers: bool = False, keep_salt: bool = False) -> DataFrame:
    """Pairs with equal ``keys`` that can be within ``radius`` metres, with their spherical distance.

    ``radius`` is a number or the name of one of the ``keys``. Sides carry the
    suffixes ``_from`` and ``_to``. No pair inside the radius is missing, and none
    is much farther apart: the exact distance remains to be checked.
    """
    reach = F.col(radius) if isinstance(radius, str) else radius
    sides = [(observers, "from"), (contacts, "to")]
    (placed, at), (reaching, to) = reversed(sides) if copy_observers else sides
    placed = with_home_cell(placed, f"northing_dd_{at}", f"easting_dd_{at}", reach)
    reaching = with_reach_cells(reaching, f"northing_dd_{to}", f"easting_dd_{to}", reach)
    cells = (*keys, "cx", "cy", "cz")
    met = salted_snapshot_join(placed, f"report_id_{at}", reaching, hot_key_salts(placed, cells, hot_rows), keys=cells, keep_salt=keep_salt)
    return with_spherical_distance(met).where(F.col("distance_sphere") <= reach / F.lit(ELLIPSOID_OVER_SPHERE_MIN))


def pairs_within_range(units: DataFrame, radius_m: float, hot_rows: int = HOT_SNAPSHOT_ROWS) -> DataFrame:
    """Every blue-red pair of a snapshot no farther apart than ``radius_m``, with unit ids and geometry."""
    blue = side(usable(units, "blue"), "from", keys=("snapshot_id", "session_id"), extra=("ts",))
    red = side(usable(units, "red"), "to")
    if radius_m < 0 or math.isnan(radius_m):
        return with_geometry(with_spherical_distance(blue.join(red, "snapshot_id"))).limit(0)
    cand = near_candidates(blue, red, radius_m, hot_rows=hot_rows)
    return with_geometry(cand).where(F.col("distance") <= F.lit(radius_m))


def contacts_within_range(units: DataFrame, radius_m: float = 60000.0,
                          hot_rows: int = HOT_SNAPSHOT_ROWS) -> DataFrame:
    """The pair table's rows no farther apart than ``radius_m``."""
    return pairs_within_range(units, radius_m, hot_rows).select(*PAIR_COLUMNS)


def observers_with_contacts(units: DataFrame) -> DataFrame:
    """Usable blue reports of snapshots that hold a usable red one."""
    return usable(units, "blue").join(usable(units, "red").select("snapshot_id"), "snapshot_id", "left_semi")


def red_links(units: DataFrame, link_m: float = GROUP_LINK_M, contact: str = "red",
              hot_rows: int = HOT_SNAPSHOT_ROWS) -> DataFrame:
    """Links (both directions) between red reports of a snapshot within ``link_m``."""
    red = usable(units, contact).select("snapshot_id", "report_id", "northing_dd", "easting_dd")
    a = with_home_cell(red.select("snapshot_id", F.col("report_id").alias("a"),
                                  F.col("northing_dd").alias("lat_a"), F.col("easting_dd").alias("lon_a")),
                       "lat_a", "lon_a", link_m)
    b = with_reach_cells(red.select("snapshot_id", F.col("report_id").alias("b"),
                                    F.col("northing_dd").alias("lat_b"), F.col("easting_dd").alias("lon_b")),
                         "lat_b", "lon_b", link_m)
    cells = ("snapshot_id", "cx", "cy", "cz")
    cand = (salted_snapshot_join(a, "a", b, hot_key_salts(a, cells, hot_rows), keys=cells).where(F.col("a") != F.col("b"))
            .withColumn("h", haversine_distance("lat_a", "lon_a", "lat_b", "lon_b"))
            .where(F.col("h") <= F.lit(link_m / ELLIPSOID_OVER_SPHERE_MIN)))
    return (cand.withColumn("d", geodesic_distance("lat_a", "lon_a", "lat_b", "lon_b"))
            .where(F.col("d") <= F.lit(link_m)).select("snapshot_id", "a", "b"))


def connected_groups(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components by minimum-label propagation with pointer jumping.

    ``vertices``: (snapshot_id, report_id); ``links``: (snapshot_id, a, b)
    in both directions. Each round every linked vertex takes the least label
    among itself and its neighbours, then the label of its label, which
    roughly halves chain lengths per round. It stops when no label changes.
    Only vertices with links iterate; the rest are their own group. The
    links and every round's labels are written once to the shared work
    folder, so plans stay small and a lost executor never replays the loop.
    """
    edges = materialise(links.select("snapshot_id", F.col("a").alias("report_id"), F.col("b").alias("nbr")), "links")
    labels = edges.select("snapshot_id", "report_id").distinct().withColumn("label", F.col("report_id"))
    while True:
        nbr_labels = (edges.join(labels.select("snapshot_id", F.col("report_id").alias("nbr"),
                                               F.col("label").alias("nlabel")), ["snapshot_id", "nbr"])
                      .groupBy("snapshot_id", "report_id").agg(F.min("nlabel").alias("nlabel")))
        stepped = (labels.join(nbr_labels, ["snapshot_id", "report_id"])
                   .select("snapshot_id", "report_id", F.col("label").alias("old"),
                           F.least("label", "nlabel").alias("label")))
        target = stepped.select("snapshot_id", F.col("report_id").alias("label"), F.col("label").alias("jump"))
        jumped = materialise(stepped.join(target, ["snapshot_id", "label"]).select(
            "snapshot_id", "report_id", "old", F.least("label", "jump").alias("label")), "labels")
        labels = jumped.select("snapshot_id", "report_id", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            break
    alone = vertices.join(labels, ["snapshot_id", "report_id"], "left_anti").withColumn("label", F.col("report_id"))
    return labels.unionByName(alone.select("snapshot_id", "report_id", "label"))


def grouped_snapshots(red: pd.DataFrame, link_m: float) -> pd.DataFrame:
    """The groups of some whole snapshots, given all their red reports."""
    red = red.sort_values(["snapshot_id", "report_id"], ignore_index=True)
    lat, lon = (red[c].to_numpy(dtype="float64") for c in ("northing_dd", "easting_dd"))
    # Every report meets the later ones of its snapshot.
    ends = red.groupby("snapshot_id", sort=False)["report_id"].transform("size").to_numpy()
    firsts = np.flatnonzero(~red["snapshot_id"].duplicated().to_numpy())
    later = np.repeat(firsts, ends[firsts]) + ends - np.arange(len(red)) - 1
    a = np.repeat(np.arange(len(red)), later)
    b = np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later) + a + 1
    # Straight lines through the globe rule out most pairs; the margin covers rounding.
    phi, lam = np.radians(lat), np.radians(lon)
    xyz = np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)
    near = sum((c[a] - c[b]) ** 2 for c in xyz) <= (_chord(link_m) * (1 + 1e-6)) ** 2
    a, b = a[near], b[near]
    linked = geodesic_distance_np(lat[a], lon[a], lat[b], lon[b]) <= link_m
    groups = merge_roots(np.arange(len(red)), a[linked], b[linked])
    return pd.DataFrame({"snapshot_id": red["snapshot_id"], "report_id": red["report_id"],
                         "group_id": red["report_id"].to_numpy()[groups],
                         "group_size": np.bincount(groups, minlength=len(red))[groups]})


def picture_groups(units: DataFrame, link_m: float = GROUP_LINK_M, crowded_reds: int = CROWDED_REDS) -> DataFrame:
    """Red contacts of each snapshot grouped through chains of neighbours within ``link_m``.

    Links never leave a snapshot, so whole snapshots are dealt out and grouped where
    they lie, and no link is shuffled. A snapshot of more than ``crowded_reds`` red
    reports is grouped by several tasks together instead; the result does not depend
    on it. ``units`` is read several times, so pass a stored table.
    """
    red = usable(units, "red").select("snapshot_id", "report_id", "northing_dd", "easting_dd")
    alone = red.where(F.col("snapshot_id").isNull())
    red = red.where(F.col("snapshot_id").isNotNull())
    sizes = red.groupBy("snapshot_id").agg(F.count("*").alias("reds"))
    crowded = F.col("reds") > crowded_reds
    pairs, has_crowded = sizes.agg(F.sum(F.when(~crowded, F.col("reds").cast("double") ** 2 / 2)), F.max(crowded)).first()
    large = None
    if has_crowded:
        names = materialise(sizes.where(crowded).select("snapshot_id"), "crowded-snapshots")
        large = units.join(names, "snapshot_id", "left_semi")
        red = red.join(names, "snapshot_id", "left_anti")
    tasks = tasks_for(units, pairs, TASK_PAIRS)
    # Reports of no known snapshot have no neighbours.
    alone = alone.select("snapshot_id", "report_id", F.col("report_id").alias("group_id"), F.lit(1).cast("long").alias("group_size"))
    part = F.pmod(F.xxhash64("snapshot_id"), F.lit(tasks)).alias("part")
    groups = red.select("*", part).repartition(tasks, "part").groupBy("part").applyInPandas(
        lambda rows: grouped_snapshots(rows, link_m), alone.schema).unionByName(alone)
    return groups if large is None else groups.unionByName(_crowded_groups(large, link_m))


def _crowded_groups(units: DataFrame, link_m: float) -> DataFrame:
    """The rows of :func:`picture_groups`, found by passing labels along the links of a snapshot."""
    vertices = usable(units, "red").select("snapshot_id", "report_id")
    labels = connected_groups(vertices, red_links(units, link_m))
    size = F.count(F.lit(1)).over(Window.partitionBy("snapshot_id", "label"))
    return labels.select("snapshot_id", "report_id", F.col("label").alias("group_id"),
                         size.alias("group_size"))
