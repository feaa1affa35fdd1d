"""Pruned operators against brute force over the full pair table."""

import numpy as np
import pytest

from airpicture.operators import spatial
from airpicture.operators.pairs import relative_positions_wide
from airpicture.plans.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    return Tables(spark, f"{data_root}/{request.param}")


@pytest.fixture(scope="module")
def full_pairs(tables):
    cols = ["snapshot_id", "session_id", "report_id_from", "report_id_to", "from_clean", "distance", "aspect"]
    return relative_positions_wide(tables.units).select(*cols).toPandas()


def _ranked(full_pairs):
    p = full_pairs[full_pairs.from_clean.notna()].copy()
    p = p.sort_values(["snapshot_id", "from_clean", "distance", "report_id_from", "report_id_to"])
    p["rank"] = p.groupby(["snapshot_id", "from_clean"]).cumcount() + 1
    return p


@pytest.mark.parametrize("radius", [0.0, 5000.0, 60000.0, 400000.0, -1.0])
def test_grid_radius_join_equals_filter(tables, full_pairs, radius):
    want = full_pairs[full_pairs.distance <= radius][["report_id_from", "report_id_to"]]
    got = spatial.contacts_within_range(tables.units, radius).select("report_id_from", "report_id_to").toPandas()
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, want.values))


def test_picture_groups_are_connected_components(tables):
    got = spatial.picture_groups(tables.units).toPandas()
    links = spatial.red_links(tables.units).toPandas()
    parent = {r: r for r in got.report_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in zip(links.a, links.b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    got["want"] = [find(r) for r in got.report_id]
    members = got.groupby("want").report_id.transform("min")
    assert (got.group_id == members).all()
    assert (got.group_size == got.groupby("group_id").report_id.transform("size")).all()


def test_crowded_snapshots_have_the_same_groups(tables):
    whole, crowded = (sorted(map(tuple, spatial.picture_groups(tables.units, crowded_reds=most).collect())) for most in (1000, 3))
    assert whole == crowded
    assert any(size > 1 for *_, size in whole)


def test_grid_radius_join_across_antimeridian_and_pole(spark):
    import datetime as dt

    from airpicture.operators.units import load_units
    from airpicture.schemas import UNIT_REPORTS

    t0 = dt.datetime(2026, 3, 2, 12, 0, 0)
    rng = np.random.default_rng(5)
    rows = []
    # Made-up positions for the test: clusters straddling the antimeridian, around the north pole
    # (all longitudes) and at the equator; sides alternate.
    centres = [(10.0, 179.9), (-5.0, -179.95), (89.7, 0.0), (89.9, 120.0), (0.0, 0.0)]
    rid = 0
    for snap, (lat0, lon0) in enumerate(centres):
        for _ in range(40):
            lat = float(np.clip(lat0 + rng.normal(0, 0.3), -89.999, 89.999))
            lon = float((lon0 + rng.normal(0, 0.5 if abs(lat0) < 80 else 90) + 180) % 360 - 180)
            side = "blue" if rid % 2 else "red"

            def dms(v):
                sign = "-" if v < 0 else ""
                v = abs(v)
                d = int(v)
                m = int((v - d) * 60)
                # Every part carries the sign, since only the degrees' sign applies to the degrees.
                return f"{sign}{d}'{sign}{m}'{sign}{(v - d - m / 60) * 3600:.4f}"
            rows.append((rid, 1, snap, rid, t0, t0, side, "T", f"U {rid}", dms(lat), dms(lon), 1000, 0))
            rid += 1
    units = load_units(spark.createDataFrame(rows, UNIT_REPORTS))
    lons = units.select("easting_dd").toPandas().easting_dd
    assert (lons > 179.5).any() and (lons < -179.5).any()
    full = relative_positions_wide(units).select("report_id_from", "report_id_to", "distance").toPandas()
    for radius in (20000.0, 60000.0, 150000.0):
        want = sorted(map(tuple, full[full.distance <= radius][["report_id_from", "report_id_to"]].values))
        got = spatial.contacts_within_range(units, radius).select("report_id_from", "report_id_to").toPandas()
        assert sorted(map(tuple, got.values)) == want
        assert len(want) > 0
