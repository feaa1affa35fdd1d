"""The debriefing and the tracks of feed files against plain Python."""

from collections import defaultdict
from datetime import datetime, timezone

import pytest

from airpicture.operators import feed_tracks
from airpicture.plans import jobs
from airpicture.plans.tables import Tables
from tests.test_values import metres


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_debriefing_agrees_with_the_jobs_it_sums_up(spark, folder, request):
    folder = request.getfixturevalue(folder)
    units = [u for u in Tables(spark, folder).units.collect() if u.coords_valid]
    reports = defaultdict(list)
    for u in units:
        reports[u.session_id, u.unit_id].append(u)
    owner = {u.report_id: (u.session_id, u.unit_id) for u in units}
    closest, threats, called, alerts = {}, defaultdict(int), defaultdict(int), defaultdict(int)
    for r in jobs.closest_approach(spark, folder).collect():
        key, value = (r.session_id, r.unit_id_from), (r.min_distance, r.unit_id_to, r.at_ts)
        closest[key] = min(closest.get(key, value), value)
    for r in jobs.pair_exposure_time(spark, folder).collect():
        threats[r.session_id, r.unit_id_from] += 1
    for r in jobs.answer_commands(spark, folder).where("status = 'contact'").collect():
        called[owner[r.report_id_from]] += 1
    for r in jobs.tripwire_first_breach(spark, folder).where("report_id_from IS NOT NULL").collect():
        alerts[owner[r.report_id_from]] += 1
    found = {(r.session_id, r.unit_id): r for r in jobs.mission_debrief(spark, folder).collect()}
    assert found.keys() == {k for k, us in reports.items() if any(u.coalition == "blue" for u in us)}
    assert sum(called.values()) and sum(threats.values())
    for key, r in found.items():
        track = sorted(reports[key], key=lambda u: (u.ts, u.report_id))
        at = {u.ts: (u.northing_dd, u.easting_dd) for u in track}  # the greatest report id of each time
        stops = list(at.values())
        assert (r.callsign, r.first_ts, r.last_ts) == (track[-1].callsign, track[0].ts, track[-1].ts)
        assert r.flown_metres == pytest.approx(sum(map(metres, stops, stops[1:])), abs=1e-3)
        near = closest.get(key, (None, None, None))
        assert (r.closest_unit_id, r.closest_ts) == near[1:]
        assert r.closest_distance == (near[0] if near[0] is None else pytest.approx(near[0]))
        assert (r.threats, r.contacts_called, r.alerts) == (threats[key], called[key], alerts[key])


def follow(lines):
    """Tracks by trying every open track with every sighting of each file."""
    seen = {}
    for r in sorted(lines, key=lambda r: r.line_id):
        if r.northing_dd is not None and r.easting_dd is not None:
            seen.setdefault((r.file_name, r.coalition, r.type, r.callsign, r.northing, r.easting, r.altitude, r.heading), r)
    files = defaultdict(list)
    for r in seen.values():
        stamp = datetime.strptime(r.file_name.split("/")[1][:15], "%Y%m%dT%H%M%S").replace(tzinfo=timezone.utc).timestamp()
        files[r.server, stamp, r.file_name].append(r)
    tracks, result = {}, {}
    for (server, stamp, name), rows in sorted(files.items()):
        pairs = []
        for track_id, (last, at, _) in tracks.items():
            for r in rows:
                same = (last.server, last.coalition, last.type, last.callsign) == (server, r.coalition, r.type, r.callsign)
                if same and stamp - at <= 60:
                    d = metres((last.northing_dd, last.easting_dd), (r.northing_dd, r.easting_dd))
                    if d <= 400 * (stamp - at):
                        pairs.append((round(d, 5), track_id, r.line_id, r))
        free, taken = {r.line_id: r for r in rows}, set()
        for d, track_id, line_id, r in sorted(pairs, key=lambda p: p[:3]):
            if line_id in free and track_id not in taken:
                taken.add(track_id)
                del free[line_id]
                tracks[track_id] = (r, stamp, tracks[track_id][2] + 1)
                result[line_id] = (name, track_id, tracks[track_id][2], d)
        for line_id, r in free.items():
            tracks[line_id] = (r, stamp, 1)
            result[line_id] = (name, line_id, 1, None)
    return result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_tracks_equal_a_search_over_all_pairs(spark, folder, request):
    folder = request.getfixturevalue(folder)
    expected = follow(jobs.feed_parse(spark, folder).collect())
    found = {r.line_id: r for r in jobs.feed_track_build(spark, folder).collect()}
    assert found.keys() == expected.keys() and any(e[2] > 2 for e in expected.values())
    for line_id, (name, track_id, point, distance) in expected.items():
        r = found[line_id]
        assert (r.file_name, r.track_id, r.point) == (name, track_id, point)
        assert r.distance == (distance if distance is None else pytest.approx(distance, abs=1e-3))


def test_sightings_of_one_callsign_go_to_the_closest_free_track(spark):
    # Made up for the test: a server's files, with several aircraft of one callsign or of none.
    columns = ("line_id long, file_name string, server string, coalition string, type string, callsign string, northing string, "
               "easting string, altitude int, heading int, northing_dd double, easting_dd double")
    rows = []

    def line(line_id, clock, lat, callsign="Kite 1-1", server="s", altitude=1):
        name = f"{server}/20260302T{clock}Z_1.jsonl"
        rows.append((line_id, name, server, "blue", "F", callsign, str(lat), "0", altitude, None, lat, 0.0))

    line(1, "100000", 10.00)
    line(2, "100000", 10.02)
    line(3, "100010", 10.0205)  # closest to 2
    line(4, "100010", 10.019)  # also closest to 2, which is taken
    line(5, "100010", 10.019)  # the same sighting as 4
    line(6, "100111", 10.019)  # 61 seconds later: a new track
    line(7, "100112", 10.1)  # 9 km in one second
    line(8, "100010", 10.0, server="t")
    line(9, "100000", 5.0, callsign=None)
    line(10, "100100", 5.0, callsign=None)
    line(11, "100100", 5.0, callsign=None, altitude=2)  # as close, but a later line
    found = feed_tracks.feed_tracks(spark.createDataFrame(rows, columns).repartition(3)).collect()
    assert {r.line_id: (r.track_id, r.point) for r in found} == {
        1: (1, 1), 2: (2, 1), 3: (2, 2), 4: (1, 2), 6: (6, 1), 7: (7, 1), 8: (8, 1), 9: (9, 1), 10: (9, 2), 11: (11, 1)}
    assert feed_tracks.feed_tracks(spark.createDataFrame([], columns)).collect() == []
