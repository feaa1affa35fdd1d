"""Relative positions between units of one snapshot.

The pair table holds, for every snapshot, one row per (blue report, red
report): the red unit's position relative to the blue one. Both sides are
joined on ``snapshot_id`` (plus a salt), so the product never crosses
snapshots.

A snapshot with more than ``HOT_SNAPSHOT_ROWS`` usable reports is salted:
its observers are spread over ``ceil(rows / HOT_SNAPSHOT_ROWS)`` buckets by
a hash of the report id and its contacts are copied into every bucket, so
its product is formed by that many tasks instead of one. The hot snapshots
are found with a count that combines on the map side; its output holds at
most rows / HOT_SNAPSHOT_ROWS entries, and adaptive execution chooses how
to join it from its actual size. Other snapshots keep salt 0 and are not
copied.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpicture.functions.classify import altitude_band, aspect_angle, aspect_class
from airpicture.functions.geodesy import geodesic_distance, haversine_distance, initial_bearing
from airpicture.operators.units import usable
from airpicture.session import materialise

OBSERVER_SIDE = "blue"
CONTACT_SIDE = "red"
# Usable reports above which one snapshot's product is split over several tasks.
HOT_SNAPSHOT_ROWS = 20000
# Pairs that a task forms on average. So many can be sorted in memory.
TASK_PAIRS = 500_000

_SIDE_FIELDS = ["report_id", "unit_id", "coalition", "type", "callsign", "altitude", "heading",
                "northing_dd", "easting_dd", "callsign_key"]

POSITIONS = ["northing_dd_from", "easting_dd_from", "northing_dd_to", "easting_dd_to"]

PAIR_COLUMNS = ["snapshot_id", "session_id", "report_id_from", "report_id_to",
                "coalition_from", "type_from", "callsign_from", "altitude_from", "heading_from",
                "coalition_to", "type_to", "callsign_to", "altitude_to", "heading_to",
                "distance", "bearing", "altitude_differential", "numerical_aspect", "aspect",
                "from_clean"]


def side(units: DataFrame, suffix: str, keys=("snapshot_id",), extra=()) -> DataFrame:
    """Rename a side's unit columns with a ``_from`` / ``_to`` suffix."""
    cols = [F.col(k) for k in keys] + [F.col(c).alias(f"{c}_{suffix}") for c in (*_SIDE_FIELDS, *extra)]
    return units.select(*cols)


def snapshot_salts(units: DataFrame, hot_rows: int = HOT_SNAPSHOT_ROWS) -> DataFrame:
    """(snapshot_id, _buckets) for snapshots with more than ``hot_rows`` usable reports."""
    return hot_key_salts(usable(units), ("snapshot_id",), hot_rows)


def _pairs_formed(blue: str = OBSERVER_SIDE, red: str = CONTACT_SIDE) -> Column:
    """Pairs of a group of reports, as an aggregate."""
    return F.count_if(F.col("coalition") == blue).cast("double") * F.count_if(F.col("coalition") == red)


def pairing_tasks(units: DataFrame, observer: str = OBSERVER_SIDE, contact: str = CONTACT_SIDE,
                  hot_rows: int = HOT_SNAPSHOT_ROWS, task_pairs: int = TASK_PAIRS) -> tuple[int, DataFrame | None]:
    """How many tasks should pair ``units``, and the salts of crowded snapshots, or None if there are none.

    A snapshot forms many times more pairs than it has reports, so the number of
    tasks must follow from the pairs: by the size of the reports alone, a task
    would get more pairs than it can sort in memory. Counts ``units``, so pass a stored table.
    """
    sizes = usable(units).where(F.col("snapshot_id").isNotNull()).groupBy("snapshot_id").agg(
        F.count("*").alias("rows"), _pairs_formed(observer, contact).alias("pairs"))
    rows, pairs = sizes.agg(F.max("rows"), F.sum("pairs")).first()
    return tasks_for(units, pairs, task_pairs), snapshot_salts(units, hot_rows) if (rows or 0) > hot_rows else None


def tasks_for(units: DataFrame, pairs: float | None, task_pairs: int) -> int:
    """Tasks of about ``task_pairs`` pairs; fewer pairs are still spread over the cores, unless they are very few."""
    cores = units.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil((pairs or 0) / task_pairs), min(cores, math.ceil((pairs or 0) * 20 / task_pairs)))


def opposing_candidates_in_tasks(units: DataFrame, task_pairs: int = TASK_PAIRS, spread_by: str = "report_id_from",
                                 hot_rows: int = HOT_SNAPSHOT_ROWS) -> DataFrame:
    """The pairs of :func:`opposing_candidates`, few enough in each task to be sorted there.

    ``_salt`` is kept: the pairs of a snapshot and salt lie in one task. It follows
    from ``spread_by``, a column of the observers. ``units`` is read several times,
    so pass a stored table.
    """
    tasks, salts = pairing_tasks(units, hot_rows=hot_rows, task_pairs=task_pairs)
    blue = side(usable(units, OBSERVER_SIDE), "from", keys=("snapshot_id", "session_id"), extra=("ts",))
    return salted_snapshot_join(blue, spread_by, side(usable(units, CONTACT_SIDE), "to"), salts, keep_salt=True, tasks=tasks)


def opposing_candidates(units: DataFrame, observer: str = OBSERVER_SIDE, contact: str = CONTACT_SIDE,
                        observers: DataFrame | None = None, hot_rows: int | None = HOT_SNAPSHOT_ROWS,
                        keep_salt: bool = False) -> DataFrame:
    """Every (observer, contact) pair of one snapshot, positions only.

    ``observers`` optionally replaces the observer side (already filtered,
    e.g. to checked-in units); it must carry the units columns. Without
    ``hot_rows`` no snapshot is split, and the join needs no more than rows of
    a snapshot lying together.
    """
    blue = usable(units if observers is None else observers, observer)
    red = usable(units, contact)
    blue = side(blue, "from", keys=("snapshot_id", "session_id"), extra=("ts",))
    red = side(red, "to")
    if hot_rows is None:
        return blue.join(red, "snapshot_id")
    return salted_snapshot_join(blue, "report_id_from", red, snapshot_salts(units, hot_rows), keep_salt=keep_salt)


def candidates_by_unit(units: DataFrame, first_only: bool = False, hot_rows: int = HOT_SNAPSHOT_ROWS,
                       task_rows: int = 40_000, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Every (observer, contact) pair of one snapshot, all pairs of one observer's session in one task.

    The reports are dealt out by session before they are paired, so a window
    over ``session_id``, ``_part`` and the units moves no pairs, and a group of
    them is summed up before it moves. ``_part`` follows from the observer's
    unit: a session of more than ``hot_rows`` reports, or more than half of
    ``task_pairs`` pairs, is split by it, and its contacts are copied. ``first``
    marks the pair of the units' smallest report ids in the snapshot;
    ``first_only`` leaves out the others.
    """
    sides = usable(units).where(F.col("coalition").isin(OBSERVER_SIDE, CONTACT_SIDE) & F.col("snapshot_id").isNotNull())
    # An observer whose reports of one snapshot name several sessions counts in each of them.
    session = F.when((F.col("coalition") == OBSERVER_SIDE) & ~F.lit(first_only), F.col("session_id"))
    same_unit = Window.partitionBy("snapshot_id", "coalition", "unit_id", session)
    stored = materialise(sides.withColumn("first", F.col("report_id") == F.min("report_id").over(same_unit)), "units-to-pair")
    sizes = materialise(stored.groupBy("snapshot_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col("coalition") == CONTACT_SIDE).alias("contacts"), _pairs_formed().alias("pairs")), "snapshot-sizes")
    rows, pairs = sizes.agg(F.sum("rows"), F.sum("pairs")).first()
    # Parts differ in size and several can fall to one task, so they are dealt to twice as many tasks.
    tasks = max(-(-(rows or 0) // task_rows), tasks_for(stored, pairs, task_pairs // 2))
    kept = stored.where("first") if first_only else stored
    blue = side(usable(kept, OBSERVER_SIDE), "from", keys=("snapshot_id", "session_id"), extra=("ts", "first"))
    # A contact belongs to the sessions of its snapshot's observers.
    sessions = blue.select("snapshot_id", "session_id").distinct()
    red = side(usable(kept, CONTACT_SIDE), "to", extra=("first",)).join(sessions, "snapshot_id")
    met = F.sum(F.when(F.col("coalition") == OBSERVER_SIDE, F.col("contacts")))
    parts = F.greatest(F.ceil(F.count("*") / hot_rows), F.ceil(met * 2 / task_pairs)).cast("int")
    salts = stored.join(sizes, "snapshot_id").groupBy("session_id").agg(parts.alias("_buckets")).where("_buckets > 1")
    buckets = F.coalesce(F.col("_buckets"), F.lit(1))
    blue = blue.join(salts, "session_id", "left").withColumn("_part", F.pmod(F.xxhash64("unit_id_from"), buckets).cast("int"))
    red = red.join(salts, "session_id", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), buckets - 1)))
    keys = ["session_id", "_part", "snapshot_id"]
    packed = [df.select(*keys, F.struct(*[c for c in df.columns if c not in (*keys, "_buckets")]).alias(name))
              for df, name in ((blue, "blue"), (red, "red"))]
    snapshots = (packed[0].unionByName(packed[1], allowMissingColumns=True).repartition(tasks, "session_id", "_part")
                 .groupBy(*keys).agg(F.collect_list("blue").alias("blue"), F.collect_list("red").alias("red")))
    pairs = snapshots.select(*keys, "red", F.explode("blue").alias("blue")).select(*keys, "blue", F.explode("red").alias("red"))
    return pairs.select(*keys, "blue.*", "red.*").withColumn("first", F.col("first_from") & F.col("first_to"))


def salted_snapshot_join(spread: DataFrame, spread_id: str, copied: DataFrame, salts: DataFrame | None,
                         keys: tuple[str, ...] = ("snapshot_id",), keep_salt: bool = False, tasks: int | None = None) -> DataFrame:
    """Inner join on ``keys``, with hot key values split over their salt buckets.

    ``salts`` holds ``keys`` and ``_buckets`` for the hot values only. Rows
    of ``spread`` go to one bucket (hash of ``spread_id``); rows of
    ``copied`` are copied into every bucket of their key, so each pair meets
    exactly once. ``keep_salt`` leaves the bucket in ``_salt``, so a window
    that includes it needs no further exchange. Without ``salts`` no key is
    split. ``tasks`` sets the number of tasks that form the pairs.
    """
    keys = list(keys)
    dealt = lambda df, *on: df.repartition(tasks, *on) if tasks else df
    if salts is None:
        joined = dealt(spread, *keys).join(dealt(copied, *keys), keys)
        return joined.withColumn("_salt", F.lit(0)) if keep_salt else joined
    spread = (spread.join(salts, keys, "left")
              .withColumn("_salt", F.when(F.col("_buckets").isNull(), F.lit(0))
                          .otherwise(F.pmod(F.xxhash64(spread_id), F.col("_buckets")).cast("int")))
              .drop("_buckets"))
    copied = (copied.join(salts, keys, "left")
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
              .drop("_buckets"))
    joined = dealt(spread, *keys, "_salt").join(dealt(copied, *keys, "_salt"), [*keys, "_salt"])
    return joined if keep_salt else joined.drop("_salt")


def hot_key_salts(df: DataFrame, keys: tuple[str, ...], hot_rows: int = HOT_SNAPSHOT_ROWS) -> DataFrame:
    """(keys, _buckets) for key values of ``df`` with more than ``hot_rows`` rows."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return (sizes.where(F.col("_rows") > hot_rows)
            .select(*keys, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_buckets")))


def with_spherical_distance(pairs: DataFrame, name: str = "distance_sphere") -> DataFrame:
    return pairs.withColumn(name, haversine_distance("northing_dd_from", "easting_dd_from",
                                                     "northing_dd_to", "easting_dd_to"))


def pair_distance(pair: str = "") -> Column:
    """Metres between the two units of a pair; ``pair`` is the prefix of a struct that holds their positions."""
    return geodesic_distance(*[f"{pair}{c}" for c in POSITIONS])


def with_geometry(pairs: DataFrame) -> DataFrame:
    """Add distance, bearing, altitude band, aspect angle and class, and from_clean."""
    bearing = initial_bearing("northing_dd_from", "easting_dd_from", "northing_dd_to", "easting_dd_to")
    return (pairs
            .withColumn("distance", pair_distance())
            .withColumn("bearing", bearing)
            .withColumn("altitude_differential", altitude_band("altitude_from", "altitude_to"))
            .withColumn("numerical_aspect", aspect_angle("bearing", "heading_to"))
            .withColumn("aspect", aspect_class("numerical_aspect"))
            .withColumn("from_clean", F.col("callsign_key_from")))


def relative_positions_wide(units: DataFrame, observers: DataFrame | None = None,
                            hot_rows: int | None = HOT_SNAPSHOT_ROWS) -> DataFrame:
    """Pair table with positions, unit ids and ts kept for further jobs."""
    return with_geometry(opposing_candidates(units, observers=observers, hot_rows=hot_rows))


def relative_positions(units: DataFrame, observers: DataFrame | None = None,
                       hot_rows: int | None = HOT_SNAPSHOT_ROWS) -> DataFrame:
    """The pair table: one row per blue and red report of the same snapshot."""
    return relative_positions_wide(units, observers, hot_rows).select(*PAIR_COLUMNS)


def relative_positions_by_session(units: DataFrame) -> DataFrame:
    """The pair table with each session's rows in one task, or in a few for a large session."""
    return with_geometry(candidates_by_unit(units)).select(*PAIR_COLUMNS)


def lookup_projection(pairs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Compact per-contact layout: contact fields without suffix, then geometry.

    ``keep`` names extra pair columns to carry along (e.g. for partitioning).
    """
    return pairs.select(*(keep or []),
        "snapshot_id", "report_id_from", "report_id_to",
        F.col("coalition_to").alias("coalition"), F.col("type_to").alias("type"),
        F.col("callsign_to").alias("callsign"), F.col("altitude_to").alias("altitude"),
        F.col("heading_to").alias("heading"),
        "distance", "bearing", "altitude_differential", "numerical_aspect", "aspect", "from_clean")


def pair_distance_haversine(units: DataFrame) -> DataFrame:
    """Spherical distance of every blue-red pair next to its ratio to the ellipsoidal one."""
    pairs = with_spherical_distance(opposing_candidates(units))
    pairs = pairs.withColumn("distance", geodesic_distance("northing_dd_from", "easting_dd_from",
                                                           "northing_dd_to", "easting_dd_to"))
    return pairs.select(
        "snapshot_id", "report_id_from", "report_id_to", "distance_sphere",
        F.when(F.col("distance") != 0, F.col("distance_sphere") / F.col("distance")).alias("distance_ratio"))


def first_unit_by_callsign(units: DataFrame, observer: str = OBSERVER_SIDE) -> DataFrame:
    """Per snapshot and exact raw callsign, the blue report with the smallest report_id."""
    first = F.min(F.struct("report_id", "unit_id", "northing_dd", "easting_dd", "altitude", "heading")).alias("r")
    return (usable(units, observer).where(F.col("callsign").isNotNull())
            .groupBy("snapshot_id", "callsign").agg(first)
            .select("snapshot_id", "callsign", "r.*"))


def same_side_pairs(units: DataFrame, observer: str = OBSERVER_SIDE) -> DataFrame:
    """Friendly picture: each blue callsign's first report against every other
    blue report of its snapshot whose raw callsign differs.

    The aspect angle uses the observer's own heading.
    """
    obs = first_unit_by_callsign(units, observer).select(
        "snapshot_id", F.col("callsign").alias("from"), F.col("report_id").alias("report_id_from"),
        F.col("northing_dd").alias("lat_from"), F.col("easting_dd").alias("lon_from"),
        F.col("heading").alias("heading_from"))
    others = usable(units, observer).where(F.col("callsign").isNotNull()).select(
        "snapshot_id", F.col("callsign").alias("to"), F.col("report_id").alias("report_id_to"),
        F.col("northing_dd").alias("lat_to"), F.col("easting_dd").alias("lon_to"))
    pairs = salted_snapshot_join(obs, "report_id_from", others, snapshot_salts(units)).where(
        F.col("from") != F.col("to"))
    return (pairs
            .withColumn("distance", geodesic_distance("lat_from", "lon_from", "lat_to", "lon_to"))
            .withColumn("bearing", initial_bearing("lat_from", "lon_from", "lat_to", "lon_to"))
            .withColumn("numerical_aspect", aspect_angle("bearing", "heading_from"))
            .withColumn("aspect", aspect_class("numerical_aspect"))
            .select("snapshot_id", "from", "to", "report_id_from", "report_id_to",
                    "distance", "bearing", "numerical_aspect", "aspect"))
