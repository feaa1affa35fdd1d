"""Tables laid out for later reads: buckets by snapshot, and pairs by session and callsign."""

import glob
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airpicture.operators.pairs import relative_positions
from airpicture.plans import jobs
from airpicture.plans.bucketed import store_units, stored_relative_positions
from airpicture.plans.tables import Tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_units_pair_without_a_shuffle(spark, sf001, tmp_path):
    table = f"units_{uuid.uuid4().hex}"
    tables = Tables(spark, sf001)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        store_units(tables.reports, table, f"{tmp_path}/units", buckets=4)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        pairs, split = stored_relative_positions(spark, table), stored_relative_positions(spark, table, hot_rows=10)
        assert "Exchange" not in plan_of(pairs) and "Exchange" in plan_of(split)
        keys = ["report_id_from", "report_id_to", "distance"]
        want = sorted(relative_positions(tables.units).select(*keys).collect())
        assert sorted(pairs.select(*keys).collect()) == want == sorted(split.select(*keys).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_one_callsign_lies_in_few_row_groups(spark, sf001, tmp_path):
    # Without coalescing this small table has several files, as a large one does.
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        pairs = jobs.relative_positions(spark, sf001, str(tmp_path))
    finally:
        spark.conf.set(coalesce, "true")
    session, key = pairs.where("from_clean is not null").groupBy("session_id", "from_clean").count().orderBy("count", "from_clean").first()[:2]
    groups = [g for f in glob.glob(f"{tmp_path}/*/relative_positions/*.parquet") for m in [pq.read_metadata(f)]
              for g in (m.row_group(i) for i in range(m.num_row_groups))]
    names = pairs.columns

    def may_hold(group, column, value):
        s = group.column(names.index(column)).statistics
        return s.min <= value <= s.max

    hit = [g for g in groups if may_hold(g, "session_id", session) and may_hold(g, "from_clean", key)]
    assert len(groups) >= 4 and 1 <= len(hit) <= 2
    assert pairs.where((F.col("session_id") == session) & (F.col("from_clean") == key)).count() > 0
