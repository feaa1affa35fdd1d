"""Jobs over the history of unit pairs must not shuffle the pairs, only the reports they are formed from."""

import pytest

from airpicture.operators import pairs
from airpicture.operators.units import load_units
from airpicture.plans import jobs
from airpicture.sources.tables import read_unit_reports


@pytest.fixture(scope="module")
def units(spark, sf001):
    return load_units(read_unit_reports(spark, sf001)).cache()


def _exchanges_above_pairing(df):
    """Exchanges of the plan that lie above the step which forms the pairs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode(red" in plan
    return plan.split("Generate explode(red")[0].count("Exchange ")


@pytest.mark.parametrize("job", [ pairs.relative_positions_by_session])
def test_pairs_stay_in_their_task(units, job):
    assert _exchanges_above_pairing(job(units)) == 0


def test_split_sessions_give_the_same_pairs(units):
    columns = ["session_id", "snapshot_id", "report_id_from", "report_id_to", "unit_id_from", "ts_from"]
    plain = pairs.opposing_candidates(units).select(*columns)
    split = pairs.candidates_by_unit(units, hot_rows=100, task_rows=500)
    assert split.where("_part > 0").count() > 0
    assert split.select(*columns).exceptAll(plain).isEmpty() and plain.exceptAll(split.select(*columns)).isEmpty()


def test_lookup_files_are_compressed_and_lie_by_session(spark, sf001, tmp_path):
    jobs.lookup_projection(spark, sf001, str(tmp_path))
    files = [p for p in tmp_path.rglob("part-*") if p.is_file()]
    assert files and all(p.name.endswith(".json.gz") and p.parent.name.startswith("session_id=") for p in files)
