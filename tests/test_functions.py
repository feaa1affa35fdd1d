"""Column functions on small rows built here, odd values included."""

import pytest
from pyspark.sql import functions as F

from airpicture.functions import (
    altitude_band, aspect_angle, aspect_class, callsign_key, dms_to_degrees, geodesic_distance,
    geodesic_distance_np, haversine_distance, initial_bearing, tokens,
)
from airpicture.functions.coords import coordinate_reject_reason


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_dms_to_degrees(spark):
    texts = ["10'30'0", "10'60'0", "10'0'72", "-10'30'0", "-10'-30'0", "10'30'0'N", "10'30", "x'0'0",
             " 10 '30' 0 ", "", None, "10°30'0\"", "10,5'0'0", "1e1'0'0", "\t5'0'0"]
    got = one_col(spark, texts, "t string", dms_to_degrees("t"))
    want = [10.5, 11.0, 10.02, -9.5, -10.5, 10.5, None, None, 10.5, None, None, None, None, None, 5.0]
    assert [None if g is None else round(g, 9) for g in got] == [None if w is None else round(w, 9) for w in want]


def test_reject_reasons(spark):
    rows = [(None, "1'0'0"), ("  ", "1'0'0"), ("1'0'0", None), ("1'0", "1'0'0"), ("1'0'0", "x"),
            ("91'0'0", "1'0'0"), ("1'0'0", "181'0'0")]
    df = spark.createDataFrame(rows, "n string, e string")
    got = [r[0] for r in df.select(coordinate_reject_reason("n", "e")).collect()]
    assert got == ["northing_missing", "northing_missing", "easting_missing", "northing_unparsed",
                   "easting_unparsed", "latitude_out_of_range", None]


def test_callsign_key(spark):
    got = one_col(spark, ["Alder 1-1", "Éa_b 1-1", "--", None, " Kestrel\t3-2 ", "Ölund 2-1", "Cormo_rant 1-1"],
                  "c string", callsign_key("c"))
    assert got == ["alder11", "éa_b11", "", None, "kestrel32", "ölund21", "cormo_rant11"]
    # Re-keying a key gives itself.
    again = one_col(spark, [g for g in got if g is not None], "c string", callsign_key("c"))
    assert again == [g for g in got if g is not None]


def test_tokens_split_on_unicode_white_space(spark):
    got = one_col(spark, ["overlord\tkestrel32\nbogey dope", "  ", None], "t string", tokens("t"))
    assert got[0] == ["overlord", "kestrel32", "bogey", "dope"]
    assert got[1] == []


BOUNDARY = [  # lat1, lon1, lat2, lon2, ellipsoid m, sphere m, bearing
    (0, 0, 0, 1, 111319.491, 111195.080, 90),
    (0, 0, 1, 0, 110574.389, 111195.080, 0),
    (0, 0, 90, 0, 10001965.729, 10007557.176, 0),
    (0, 179.5, 0, -179.5, 111319.491, 111195.080, 90),
    (10, 20, 10, 20, 0.0, 0.0, 0),
]


def test_distances_and_bearing(spark):
    df = spark.createDataFrame([tuple(float(x) for x in b[:4]) for b in BOUNDARY], "a double, b double, c double, d double")
    out = (df.withColumn("e", geodesic_distance("a", "b", "c", "d"))
           .select("e", haversine_distance("a", "b", "c", "d").alias("s"),
                   initial_bearing("a", "b", "c", "d").alias("br")).collect())
    for row, b in zip(out, BOUNDARY):
        assert row["e"] == pytest.approx(b[4], abs=1e-3)
        assert row["s"] == pytest.approx(b[5], abs=1e-3)
        assert row["br"] == pytest.approx(b[6], abs=1e-6)


def test_geodesic_missing_is_null_and_antipodes_are_solved(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 1.0), (95.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 180.0),
                                (0.0, 10.0, 0.0, -170.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.withColumn("e", geodesic_distance("a", "b", "c", "d")).select("e").collect()]
    assert got[:2] == [None, None]
    # Antipodes on the equator: the shortest path runs over a pole, twice the quarter meridian.
    assert got[2] == pytest.approx(20003931.459, abs=1e-3)
    assert got[3] == pytest.approx(20003931.459, abs=1e-3)


def test_azimuth_search_agrees_with_vincenty():
    import numpy as np
    from airpicture.functions.geodesy import _distance_by_azimuth_search
    rng = np.random.default_rng(11)
    lat1, lat2 = rng.uniform(-89, 89, 5000), rng.uniform(-89, 89, 5000)
    lon1, lon2 = rng.uniform(-180, 180, 5000), rng.uniform(-180, 180, 5000)
    vincenty = geodesic_distance_np(lat1, lon1, lat2, lon2)
    search = _distance_by_azimuth_search(lat1, lat2, lon2 - lon1)
    ok = ~np.isnan(vincenty)
    assert np.abs(vincenty[ok] - search[ok]).max() < 1e-4
    # Across the band where the iteration stops converging, distances stay continuous.
    lon = np.linspace(178.0, 180.0, 401)
    near = geodesic_distance_np(np.zeros_like(lon), np.zeros_like(lon), np.full_like(lon, 0.3), lon)
    assert not np.isnan(near).any() and (np.diff(near) > 0).all() and np.abs(np.diff(near)).max() < 1000


def test_geodesic_symmetric_and_bounded_by_sphere():
    import numpy as np
    rng = np.random.default_rng(7)
    lat1, lat2 = rng.uniform(-89, 89, 2000), rng.uniform(-89, 89, 2000)
    lon1, lon2 = rng.uniform(-180, 180, 2000), rng.uniform(-180, 180, 2000)
    d12 = geodesic_distance_np(lat1, lon1, lat2, lon2)
    d21 = geodesic_distance_np(lat2, lon2, lat1, lon1)
    ok = ~np.isnan(d12)
    assert ok.all()
    assert np.allclose(d12[ok], d21[ok], atol=1e-6)
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    sphere = 2 * 6371008.7714 * np.arcsin(np.sqrt(h))
    from airpicture.functions import ELLIPSOID_OVER_SPHERE_MAX, ELLIPSOID_OVER_SPHERE_MIN
    ratio = d12[ok] / sphere[ok]
    assert ratio.min() >= ELLIPSOID_OVER_SPHERE_MIN and ratio.max() <= ELLIPSOID_OVER_SPHERE_MAX


def test_altitude_band_and_aspect(spark):
    df = spark.createDataFrame([(1001,), (1000,), (0,), (-1000,), (-1001,), (None,)], "d int")
    got = [r[0] for r in df.select(altitude_band(F.col("d"), F.lit(0))).collect()]
    assert got == ["low", "co altitude", "co altitude", "co altitude", "high", None]
    pairs = spark.createDataFrame([(10.0, 350), (350.0, 10), (0.0, 360), (90.0, None)], "b double, h int")
    got = [r[0] for r in pairs.select(aspect_angle("b", "h")).collect()]
    assert got[:3] == [340.0, 340.0, 0.0] and got[3] is None
    angles = [0.0, 30.0, 330.0, 30.001, 90.0, 270.0, 329.999, 90.001, 149.999, 210.001, 269.999, 150.0, 210.0,
              float("nan"), None]
    want = ["hot"] * 3 + ["beaming"] * 4 + ["flanking"] * 4 + ["cold"] * 2 + ["unknown"] * 2
    assert one_col(spark, angles, "a double", aspect_class("a")) == want
