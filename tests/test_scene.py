"""A small hand-checked scene: pairs, nearest contacts, replies and tripwires."""

import datetime as dt

import pytest

from airpicture.operators.commands import answer_commands, classify_commands
from airpicture.operators.pairs import relative_positions, same_side_pairs
from airpicture.operators.units import load_units
from airpicture.schemas import UNIT_COMMANDS, UNIT_REPORTS

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)
SCENE = [  # report_id, coalition, type, callsign, northing, easting, altitude, heading
    (0, "blue", "T-1", "Alder 1-1", "0'0'0", "0'0'0", 20000, 90),
    (1, "blue", "T-1", "Alder 1-2", "0'0'0", "3'0'0", 20000, 360),
    (2, "red", "T-2", "Rook 1-1", "0'0'0", "1'0'0", 19000, 90),
    (3, "red", "T-3", "Rook 1-1", "0'0'0", "0'60'0", 18999, 270),
    (4, "red", "T-2", "Rook 2-1", "1'0'0", "0'0'0", 21001, 60),
    (5, "Red", "T-2", "Rook 3-1", "0'0'1", "0'0'0", 20000, 0),
]


@pytest.fixture(scope="module")
def reports(spark):
    rows = [(r[0], 1, 10, r[0], T0, T0, *r[1:]) for r in SCENE]
    # A re-delivered copy of report 4 arriving later must be collapsed.
    rows.append((4, 1, 10, 4, T0, T0 + dt.timedelta(seconds=9), *SCENE[4][1:]))
    return spark.createDataFrame(rows, UNIT_REPORTS)


@pytest.fixture(scope="module")
def units(reports):
    return load_units(reports)


def test_pairs(units):
    got = {(r.report_id_from, r.report_id_to): r for r in relative_positions(units).collect()}
    want = {
        (0, 2): (111319.491, 90, "co altitude", 0, "hot"),
        (0, 3): (111319.491, 90, "low", 180, "cold"),
        (0, 4): (110574.389, 0, "high", 60, "beaming"),
        (1, 2): (222638.982, 270, "co altitude", 180, "cold"),
        (1, 3): (222638.982, 270, "low", 0, "hot"),
        (1, 4): (351772.236, 288.445, "high", 228.445, "flanking"),
    }
    assert set(got) == set(want)
    for key, (dist, bearing, band, angle, aspect) in want.items():
        r = got[key]
        assert r.distance == pytest.approx(dist, abs=1e-3)
        assert r.bearing == pytest.approx(bearing, abs=1e-3)
        assert r.numerical_aspect == pytest.approx(angle, abs=1e-3)
        assert (r.altitude_differential, r.aspect) == (band, aspect)


def test_same_side_uses_observer_heading(units):
    rows = same_side_pairs(units).where("`from` = 'Alder 1-1'").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["to"] == "Alder 1-2" and r.distance == pytest.approx(333958.472, abs=1e-3)
    assert r.bearing == pytest.approx(90) and r.numerical_aspect == pytest.approx(0) and r.aspect == "hot"


COMMANDS = [  # text, expected status, expected contact
    ("overlord alder11 bogey dope", "contact", 4),
    ("OVERLORD Alder1-2 request Bogey Dope", "contact", 2),
    ("overlord Alder 1-1 bogey dope", "no_contact", None),
    ("overlord rook11 bogey dope", "no_contact", None),
    ("overlord alder11 tripwire bogey dope 5", "contact", 4),
    ("overlord alder11 set tripwire 111000", "tripwire_set", None),
    ("overlord alder11 tripwire 2e5", "tripwire_set", None),
    ("overlord nobody tripwire 5000", "tripwire_set", None),
    ("overlord alder11 tripwire 20 miles", "invalid_distance", None),
    ("tower alder11 bogey dope", "invalid_input", None),
    ("overlord alder11", "invalid_input", None),
    ("overlord", "invalid_input", None),
    ("", "invalid_input", None),
    (None, "invalid_input", None),
    ("overlord, alder11 bogey dope", "invalid_input", None),
    ("overlord alder11 check in", "invalid_input", None),
]


@pytest.fixture(scope="module")
def commands(spark):
    rows = [(100 + i, 1, T0 + dt.timedelta(seconds=5), text) for i, (text, _, _) in enumerate(COMMANDS)]
    rows.append(rows[0])  # a re-sent message: one reply only
    return spark.createDataFrame(rows, UNIT_COMMANDS)


def test_replies(commands, reports, units):
    got = {r.cmd_id: r for r in answer_commands(commands, reports, units).collect()}
    assert len(got) == len(COMMANDS)
    for i, (text, status, contact) in enumerate(COMMANDS):
        r = got[100 + i]
        assert (text, r.status, r.report_id_to) == (text, status, contact)
    assert got[102].message == "No red coalition targets found."
    assert got[108].message == "Invalid tripwire distance."
    assert got[109].message == "Invalid input."


def test_classification_keys_and_radius(commands):
    got = {r.cmd_id: r for r in classify_commands(commands).collect()}
    assert got[106].tripwire_distance == 2e5 and got[106].intent == "tripwire"
    assert got[102].callsign_key == "alder" and got[110].callsign_key == "alder11"
    assert got[111].callsign_key is None and got[115].intent == "check_in"
