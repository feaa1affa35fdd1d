"""Property tests: column functions against plain-Python statements of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from airpicture.functions import callsign_key, dms_to_degrees

_PART = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$")


def dms_by_rule(text):
    if text is None:
        return None
    parts = text.split("'")
    if len(parts) < 3:
        return None
    values = []
    for p in parts[:3]:
        m = _PART.match(p)
        if not m:
            return None
        values.append(float(m.group(1)))
    return values[0] + values[1] / 60 + values[2] / 3600


number = st.one_of(st.integers(-200, 200).map(str), st.floats(-200, 200, allow_nan=False).map(lambda f: f"{f:.4f}"))
padding = st.sampled_from(["", " ", "\t", "  "])
part = st.one_of(st.tuples(padding, number, padding).map("".join), st.sampled_from(["", "x", "1e3", "--", "N"]))
dms_text = st.one_of(st.lists(part, min_size=1, max_size=5).map("'".join), st.none())


@settings(max_examples=60, deadline=None)
@given(st.lists(dms_text, min_size=1, max_size=40))
def test_dms_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dms_to_degrees("t")).collect()]
    want = [dms_by_rule(t) for t in texts]
    assert [None if g is None else round(g, 9) for g in got] == [None if w is None else round(w, 9) for w in want]


callsign = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("AbÖé_ -3\t.#ß1")), max_size=12))


@settings(max_examples=40, deadline=None)
@given(st.lists(callsign, min_size=1, max_size=40))
def test_callsign_key_matches_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "c string")
    got = [r[0] for r in df.select(callsign_key("c")).collect()]
    want = [None if n is None else re.sub(r"\W+", "", n).lower() for n in names]
    assert got == want


_NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def classify_by_rule(text):
    tokens = [] if text is None else text.split()
    if len(tokens) < 2 or tokens[0].lower() != "overlord":
        return None, "invalid_input", None
    key = re.sub(r"\W+", "", tokens[1]).lower()
    request = " ".join(tokens[2:]).lower()
    if "bogey dope" in request:
        return key, "bogey_dope", None
    if "tripwire" in request:
        if _NUMBER.match(tokens[-1]):
            return key, "tripwire", float(tokens[-1])
        return key, "invalid_distance", None
    if "check in" in request:
        return key, "check_in", None
    return key, "invalid_input", None


# Made-up voice-command texts for the test.
word = st.sampled_from(["overlord", "OVERLORD", "Overlord,", "tower", "kestrel3-2", "Pilgrim1-1", "bogey", "dope",
                        "BOGEY", "set", "tripwire", "check", "in", "please", "40000", "40e3", "-5000", "40_000",
                        "NaN", "inf", "4.5", ".5", "ten", "Ölund2-1"])
gap = st.sampled_from([" ", "  ", "\t", "\n", " ", "   "])
command = st.one_of(st.none(), st.lists(st.tuples(word, gap), max_size=7).map(
    lambda parts: "".join(w + g for w, g in parts)))


@settings(max_examples=40, deadline=None)
@given(st.lists(command, min_size=1, max_size=30))
def test_classification_matches_rule(spark, texts):
    from airpicture.operators.commands import classify_commands
    from airpicture.schemas import UNIT_COMMANDS
    import datetime as dt
    rows = [(i, 1, dt.datetime(2026, 3, 2), t) for i, t in enumerate(texts)]
    got = {r.cmd_id: (r.callsign_key, r.intent, r.tripwire_distance)
           for r in classify_commands(spark.createDataFrame(rows, UNIT_COMMANDS)).collect()}
    for i, t in enumerate(texts):
        assert got[i] == classify_by_rule(t), t
