"""Command audits and spoken pictures against plain restatements of what they compute."""

import pytest
from pyspark.sql import functions as F

from airpicture.operators import commands as cmd
from airpicture.operators.units import load_units
from airpicture.plans.tables import Tables


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_callsign_suggestions(spark, folder, request):
    t = Tables(spark, request.getfixturevalue(folder))
    known, spoken = {}, {}
    for r in t.units.where("coords_valid and coalition = 'blue' and callsign_key != ''").collect():
        known.setdefault(r.session_id, set()).add(r.callsign_key)
    for r in cmd.classify_commands(t.commands).where("callsign_key != ''").collect():
        spoken.setdefault((r.session_id, r.callsign_key), set()).add(r.cmd_id)
    wanted = set()
    for (session, key), ids in spoken.items():
        keys = known.get(session, set())
        if key not in keys:
            edits, best = min(((_edits(key, k), k) for k in keys), default=(None, None))
            wanted.add((session, key, len(ids), best, edits))
    found = [tuple(r) for r in cmd.callsign_suggestions(t.commands, t.units).collect()]
    assert wanted and len(found) == len(wanted) and set(found) == wanted


def test_hindsight_equals_answers_from_the_reports_received_by_then(spark, sf001):
    t = Tables(spark, sf001)
    audit = {r.cmd_id: r for r in cmd.reply_hindsight_audit(t.commands, t.reports, t.units).collect()}
    asks = cmd.classify_commands(t.commands).where("intent = 'bogey_dope'").select("cmd_id", "ts").collect()
    assert audit.keys() == {r.cmd_id for r in asks}
    unit = {r.report_id: r.unit_id for r in t.units.select("report_id", "unit_id").collect()}
    final = {r.cmd_id: r for r in cmd.answer_commands(t.commands, t.reports, t.units).collect()}
    for r in audit.values():
        answer = final[r.cmd_id]
        assert (r.final_snapshot_id, r.final_unit_id) == (answer.snapshot_id, unit.get(answer.report_id_to))
    asks.sort(key=lambda r: (audit[r.cmd_id].outcome == "same", r.cmd_id))
    for ask in asks[:4] + asks[-3:]:
        received = t.reports.where(F.col("received_at") <= F.lit(ask.ts))
        answer = cmd.answer_commands(t.commands.where(F.col("cmd_id") == ask.cmd_id), received, load_units(received)).first()
        live = audit[ask.cmd_id]
        assert (live.live_snapshot_id, live.live_unit_id) == (answer.snapshot_id, unit.get(answer.report_id_to))
        assert live.live_distance == (None if answer.distance is None else pytest.approx(answer.distance))
