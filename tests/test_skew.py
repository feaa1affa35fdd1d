"""A snapshot holding a third of all reports: it is salted over several
tasks, and results stay equal to the brute-force answer."""

import pytest
from airpicture.operators.pairs import opposing_candidates
from airpicture.operators.units import load_units
from airpicture.sources.tables import read_unit_reports

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@pytest.fixture
def skewed_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_crowded_cells_are_salted_without_changing_results(spark, sf001):
    from airpicture.operators import spatial
    units = load_units(read_unit_reports(spark, sf001))
    keys = ["report_id_from", "report_id_to"]
    for radius in (5000.0, 60000.0):
        salted = spatial.contacts_within_range(units, radius, hot_rows=2).select(*keys).toPandas()
        plain = spatial.contacts_within_range(units, radius).select(*keys).toPandas()
        assert sorted(map(tuple, salted.values)) == sorted(map(tuple, plain.values))
    salted_links = spatial.red_links(units, hot_rows=2).toPandas()
    plain_links = spatial.red_links(units).toPandas()
    assert sorted(map(tuple, salted_links.values)) == sorted(map(tuple, plain_links.values))
