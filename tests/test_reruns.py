"""Reruns, late input and input that is easy to misread. All rows are made up for these tests."""

import datetime as dt
import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airpicture.functions.coords import with_decimal_coordinates
from airpicture.operators.pairs import relative_positions
from airpicture.operators.spatial import connected_groups
from airpicture.plans import jobs
from airpicture.sources.tables import read_unit_reports


def test_unreadable_northing_keeps_the_easting(spark):
    rows = spark.createDataFrame([(None, "10'30'0"), ("x", "10'30'0"), ("95'0'0", "10'30'0")], "northing string, easting string")
    found = [(r.northing_dd, r.easting_dd, r.coords_valid) for r in with_decimal_coordinates(rows).collect()]
    assert found == [(None, 10.5, False), (None, 10.5, False), (None, None, False)]


def test_a_long_chain_is_one_group(spark):
    n = 700
    vertices = spark.range(n).select(F.lit(1).cast("long").alias("snapshot_id"), F.col("id").alias("report_id"))
    one = spark.range(n - 1).select(F.lit(1).cast("long").alias("snapshot_id"), F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = one.union(one.select("snapshot_id", F.col("b").alias("a"), F.col("a").alias("b")))
    assert {r.label for r in connected_groups(vertices, links).collect()} == {0}


def test_running_twice_into_one_folder_changes_nothing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-")
    for job in (jobs.tripwire_registry, jobs.latest_positions, jobs.checkin_roster, jobs.coordinate_rejects):
        first, second = (sorted(map(str, job(spark, sf001, f"{folder}/{job.__name__}").collect())) for _ in range(2))
        assert first == second and first


def _far(a, b):
    """Great-circle metres between two (lat, lon) in degrees."""
    (p, x), (q, y) = (tuple(map(math.radians, v)) for v in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


@pytest.fixture(scope="module")
def pairs(spark, sf001):
    return jobs.relative_positions(spark, sf001).toPandas()


def test_tables_made_from_all_pairs(spark, sf001, pairs):
    matrix = {(r.session_id, r.aspect, r.altitude_differential): r.pairs for r in jobs.aspect_band_matrix(spark, sf001).collect()}
    wanted = Counter(zip(pairs.session_id, pairs.aspect, pairs.altitude_differential))
    assert matrix == wanted
    seen = defaultdict(list)
    for r in pairs.itertuples():
        if isinstance(r.from_clean, str):
            seen[r.snapshot_id, r.from_clean].append((r.distance, r.report_id_from, r.report_id_to))
    pictures = jobs.observer_picture(spark, sf001).collect()
    assert len(pictures) == len(seen)
    for r in pictures:
        assert [c.report_id_to for c in r.contacts] == [x[2] for x in sorted(seen[r.snapshot_id, r.from_clean])]
    assert jobs.lookup_projection(spark, sf001).count() == len(pairs)


def test_haversine_distances(spark, sf001):
    units = {r.report_id: (r.northing_dd, r.easting_dd) for r in jobs.units_load(spark, sf001).collect()}
    for r in jobs.pair_distance_haversine(spark, sf001).limit(300).collect():
        exact = _far(units[r.report_id_from], units[r.report_id_to])
        assert r.distance_sphere == pytest.approx(exact, rel=1e-5, abs=0.5)
        assert 0.99442 <= 1 / r.distance_ratio <= 1.00449
