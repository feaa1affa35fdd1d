"""Jobs over whole tables against plain Python over the same reports.

Distances come from a scalar statement of Vincenty's inverse formula, bearings
from spherical vectors, so that no value is taken from the code under test.
"""

import math
from collections import defaultdict

import pytest

from airpicture.plans import jobs
from airpicture.plans.tables import Tables

A, F_ = 6378137.0, 1 / 298.257223563


def metres(p, q):
    """Ellipsoidal distance of two (latitude, longitude) points that are not nearly antipodal."""
    if p == q:
        return 0.0
    b = A * (1 - F_)
    u1, u2 = (math.atan((1 - F_) * math.tan(math.radians(x[0]))) for x in (p, q))
    step = lam = math.radians(q[1] - p[1])
    for _ in range(100):
        s = math.hypot(math.cos(u2) * math.sin(lam), math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(lam))
        c = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(lam)
        sigma = math.atan2(s, c)
        alpha = math.cos(u1) * math.cos(u2) * math.sin(lam) / s
        k = 1 - alpha ** 2
        mid = c - 2 * math.sin(u1) * math.sin(u2) / k if k else 0.0
        g = F_ / 16 * k * (4 + F_ * (4 - 3 * k))
        old, lam = lam, step + (1 - g) * F_ * alpha * (sigma + g * s * (mid + g * c * (2 * mid ** 2 - 1)))
        if abs(lam - old) < 1e-13:
            break
    u = k * (A * A - b * b) / (b * b)
    big_a = 1 + u / 16384 * (4096 + u * (u * (320 - 175 * u) - 768))
    big_b = u / 1024 * (256 + u * (u * (74 - 47 * u) - 128))
    delta = big_b * s * (mid + big_b / 4 * (c * (2 * mid ** 2 - 1) - big_b / 6 * mid * (4 * s * s - 3) * (4 * mid ** 2 - 3)))
    return b * big_a * (sigma - delta)


def course(p, q):
    if p == q:
        return 0.0
    (a, l), (b, m) = (tuple(map(math.radians, x)) for x in (p, q))
    return math.degrees(math.atan2(math.sin(m - l) * math.cos(b), math.cos(a) * math.sin(b) - math.sin(a) * math.cos(b) * math.cos(m - l))) % 360


def aspect(bearing, heading):
    if heading is None:
        return "unknown"
    angle = abs(bearing - heading) % 360
    return ("hot" if angle <= 30 or angle >= 330 else "cold" if 150 <= angle <= 210
            else "beaming" if angle <= 90 or angle >= 270 else "flanking")


class Scene:
    def __init__(self, spark, folder):
        self.tables = Tables(spark, folder)
        self.all = [r for r in self.tables.units.collect()]
        self.known = [r for r in self.all if r.coords_valid]
        self.where = {r.report_id: (r.northing_dd, r.easting_dd) for r in self.known}
        self.snapshots = defaultdict(list)
        for r in self.known:
            self.snapshots[r.snapshot_id].append(r)
        self.pairs = [(b, r, metres(self.where[b.report_id], self.where[r.report_id]), course(self.where[b.report_id], self.where[r.report_id]))
                      for rows in self.snapshots.values() for b in rows if b.coalition == "blue" for r in rows if r.coalition == "red"]
        self.tracks = defaultdict(list)
        for r in self.known:
            self.tracks[r.session_id, r.unit_id].append(r)
        self.times = defaultdict(dict)
        for r in self.tables.reports.select("session_id", "snapshot_id", "ts").collect():
            held = self.times[r.session_id]
            held[r.snapshot_id] = min(r.ts, held.get(r.snapshot_id, r.ts))

    def before(self, report):
        """The unit's last report before this one's time."""
        return max((r for r in self.tracks[report.session_id, report.unit_id] if r.ts < report.ts),
                   key=lambda r: (r.ts, r.report_id), default=None)

    def speed(self, report):
        last = self.before(report)
        return last and metres(self.where[last.report_id], self.where[report.report_id]) / (report.ts - last.ts).total_seconds()

    def steps(self):
        """(pair before, pair) of the same two units in consecutive shared snapshots."""
        kept = {}
        for p in sorted(self.pairs, key=lambda p: (-p[0].report_id, -p[1].report_id)):
            kept[p[0].snapshot_id, p[0].unit_id, p[1].unit_id] = p
        seen = defaultdict(list)
        for p in kept.values():
            seen[p[0].session_id, p[0].unit_id, p[1].unit_id].append(p)
        for pairs in seen.values():
            for p in pairs:
                yield max((x for x in pairs if x[0].ts < p[0].ts), key=lambda x: (x[0].ts, x[0].snapshot_id), default=None), p


@pytest.fixture(scope="module", params=["sf001", "odd"])
def scene(request, spark, data_root):
    folder = f"{data_root}/{'sf0.001' if request.param == 'sf001' else 'odd'}"
    scene = Scene(spark, folder)
    scene.run = lambda job: getattr(jobs, job)(spark, folder).collect()
    return scene


def close(got, want):
    """Equal keys, and equal values but for rounding."""
    got, want = dict(got), dict(want)
    assert got.keys() == want.keys() and got
    for key, values in want.items():
        for g, w in zip(got[key], values, strict=True):
            assert g == pytest.approx(w, rel=1e-7, abs=1e-5) if isinstance(w, float) else g == w, (key, got[key], values)


def test_track_speed_and_tracks(scene):
    before = {r.report_id: scene.before(r) for r in scene.known}
    close(((r.report_id, (r.prev_report_id, r.speed_mps)) for r in scene.run("track_speed")),
          ((r.report_id, (before[r.report_id] and before[r.report_id].report_id, scene.speed(r))) for r in scene.known))
    order = {k: sorted(t, key=lambda r: (r.ts, r.report_id)) for k, t in scene.tracks.items()}
    close((((r.session_id, r.unit_id), (r.callsign, r.points_count, [p.report_id for p in r.points])) for r in scene.run("unit_tracks")),
          ((k, (t[-1].callsign, len(t), [r.report_id for r in t])) for k, t in order.items()))


def test_closure_and_aspect_changes(scene):
    steps = list(scene.steps())
    key = lambda p: (p[0].snapshot_id, p[0].unit_id, p[1].unit_id)
    rate = lambda q, p: q and (q[2] - p[2]) / (p[0].ts - q[0].ts).total_seconds()
    close((((r.snapshot_id, r.unit_id_from, r.unit_id_to), (r.distance, r.prev_snapshot_id, r.closure_mps)) for r in scene.run("closure_rate")),
          ((key(p), (p[2], q and q[0].snapshot_id, rate(q, p))) for q, p in steps))
    kind = lambda p: aspect(p[3], p[1].heading)
    close((((r.snapshot_id, r.unit_id_from, r.unit_id_to), (r.prev_snapshot_id, r.from_aspect, r.to_aspect)) for r in scene.run("aspect_changes")),
          ((key(p), (q[0].snapshot_id, kind(q), kind(p))) for q, p in steps if q and kind(q) != kind(p)))


def test_closest_approach(scene):
    groups = defaultdict(list)
    for b, r, d, _ in scene.pairs:
        groups[b.session_id, b.unit_id, r.unit_id].append((d, b.snapshot_id))
    close((((r.session_id, r.unit_id_from, r.unit_id_to), (r.min_distance, r.snapshots)) for r in scene.run("closest_approach")),
          ((k, (min(g)[0], len({s for _, s in g}))) for k, g in groups.items()))


def test_bullseye_pictures(scene):
    points = {p.point_id: (p.northing_dd, p.easting_dd) for p in scene.tables.ref_points.collect()}
    calls = {(r.report_id, i): (metres(at, scene.where[r.report_id]), course(at, scene.where[r.report_id]))
             for r in scene.known if r.coalition == "red" for i, at in points.items()}
    close((((r.report_id, r.point_id), (r.distance, r.bearing)) for r in scene.run("bullseye_picture")), calls.items())
    nearest = {}
    for (report, point), (d, _) in calls.items():
        nearest[report] = min(nearest.get(report, (d, point)), (d, point))
    close(((r.report_id, (r.distance, r.point_id)) for r in scene.run("bullseye_nearest_point")), nearest.items())


def test_estimates_stay_within_their_error(scene):
    groups = defaultdict(list)
    for _, r, d, bearing in scene.pairs:
        groups[aspect(bearing, r.heading)].append(d)
    found = {r.aspect: r for r in scene.run("distance_quantiles_by_aspect")}
    assert found.keys() == groups.keys()
    for name, distances in groups.items():
        assert found[name].pairs == len(distances)
        for q, value in ((0.1, found[name].p10), (0.5, found[name].p50), (0.9, found[name].p90)):
            ranks = [i for i, d in enumerate(sorted(distances), 1) if abs(d - value) < 1e-4]
            assert min(abs(i - math.ceil(q * len(distances))) for i in ranks) <= max(1, 0.01 * len(distances))


def test_soonest_interceptor(scene):
    """The meeting time is found by stepping and halving instead of solving an equation."""
    speed = {r.report_id: scene.speed(r) for r in scene.known}
    found = {r.report_id_to: r for r in scene.run("soonest_interceptor")}
    by_red = defaultdict(list)
    for b, r, d, bearing in scene.pairs:
        by_red[r.report_id].append((b, r, d, math.radians(bearing)))
    assert found.keys() == by_red.keys()

    def lead(pair, t):
        """How far the blue unit could be ahead of the meeting point at time t."""
        b, r, d, sight = pair
        run, h = speed[r.report_id] * t, math.radians(r.heading)
        return speed[b.report_id] * t - math.hypot(d * math.sin(sight) + run * math.sin(h), d * math.cos(sight) + run * math.cos(h))

    met = 0
    for red, pairs in by_red.items():
        able = [p for p in pairs if speed[p[0].report_id] is not None and speed[red] is not None and p[1].heading is not None]
        row = found[red]
        if row.seconds is None:
            assert all(lead(p, t) < 1e-3 for p in able for t in (0, 10, 100, 1000, 10_000, 100_000))
            continue
        met += 1
        chosen = next(p for p in able if p[0].report_id == row.report_id_from)
        assert lead(chosen, row.seconds) == pytest.approx(0, abs=0.01 + 1e-6 * chosen[2])
        for p in able:
            assert all(lead(p, row.seconds * part) <= 0.01 + 1e-6 * p[2] for part in (0, 0.25, 0.5, 0.75, 0.9, 0.99))
        if chosen[2]:
            h, run = math.radians(chosen[1].heading), speed[red] * row.seconds
            east, north = (chosen[2] * f(chosen[3]) + run * f(h) for f in (math.sin, math.cos))
            off = (row.intercept_heading - math.degrees(math.atan2(east, north)) + 180) % 360 - 180
            assert abs(off) < 1e-6 or math.hypot(east, north) < 1
    assert met > 100


def test_track_gap_fill(scene):
    want = {}
    for (session, unit), track in scene.tracks.items():
        present = {r.snapshot_id for r in track}
        for snapshot, ts in scene.times[session].items():
            last = max((r for r in track if r.ts < ts), key=lambda r: (r.ts, r.report_id), default=None)
            after = min((r for r in track if r.ts > ts), key=lambda r: (r.ts, r.report_id), default=None)
            if snapshot not in present and last and after:
                part = (ts - last.ts) / (after.ts - last.ts)
                mean = lambda a, b: None if a is None or b is None else float(a + part * (b - a))
                want[session, unit, snapshot] = (last.report_id, after.report_id, mean(last.northing_dd, after.northing_dd),
                                                 mean(last.easting_dd, after.easting_dd), mean(last.altitude, after.altitude))
    close((((r.session_id, r.unit_id, r.snapshot_id), (r.prev_report_id, r.next_report_id, r.northing_dd, r.easting_dd, r.altitude))
           for r in scene.run("track_gap_fill")), want.items())


def test_picture_changes(scene):
    groups = defaultdict(lambda: defaultdict(set))
    session_of, unit_of = ({r.report_id: r[c] for r in scene.all} for c in ("session_id", "unit_id"))
    sizes = {}
    for r in scene.run("picture_groups"):
        groups[session_of[r.report_id], r.snapshot_id][r.group_id].add(unit_of[r.report_id])
        sizes[r.group_id] = r.group_size
    want = {}
    for session, times in scene.times.items():
        before = {}
        for snapshot in sorted(times, key=lambda s: (times[s], s)):
            now = groups.get((session, snapshot), {})
            for these, others, none, several in ((now, before, "new", "merged"), (before, now, "faded", "split")):
                for group, units in these.items():
                    related = sum(bool(units & x) for x in others.values())
                    if related != 1:
                        want[snapshot, several if related else none, group] = (session, sizes[group], related)
            before = now
    close((((r.snapshot_id, r.event, r.group_id), (r.session_id, r.group_size, r.related)) for r in scene.run("picture_changes")), want.items())
