"""Snapshots form many more pairs than they have reports; no task may get more of them than it can sort in memory."""

import pytest
from pyspark.sql import functions as F

from airpicture.operators import pairs
from airpicture.operators.units import UNIT_COLUMNS

KEYS = ["session_id", "snapshot_id", "report_id_from", "report_id_to"]


@pytest.fixture(scope="module")
def units(spark):
    """One session of 200 snapshots, each with 20 blue and 20 red units: 80,000 pairs of 8,000 reports."""
    rows = spark.range(8_000).select(
        F.col("id").alias("report_id"), F.lit(1).cast("long").alias("session_id"), F.floor(F.col("id") / 40).alias("snapshot_id"),
        (F.col("id") % 40).alias("unit_id"), F.timestamp_seconds(F.floor(F.col("id") / 40) * 10).alias("ts"),
        F.when(F.col("id") % 2 == 0, "blue").otherwise("red").alias("coalition"), F.lit("F-16").alias("type"),
        F.concat(F.lit("Viper "), F.col("id") % 40).alias("callsign"), F.lit(5000).alias("altitude"), F.lit(90).alias("heading"),
        (F.col("id") % 40).cast("double").alias("northing_dd"), (F.col("id") % 7).cast("double").alias("easting_dd"),
        F.lit(True).alias("coords_valid"), F.concat(F.lit("viper"), F.col("id") % 40).alias("callsign_key"))
    return rows.withColumn("received_at", F.col("ts")).select(*UNIT_COLUMNS)


@pytest.mark.parametrize("form", [pairs.opposing_candidates_in_tasks, pairs.candidates_by_unit])
def test_no_task_gets_more_pairs_than_planned(units, form):
    formed = form(units, task_pairs=8_000)
    largest = formed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest <= 4 * 8_000
    want = pairs.opposing_candidates(units).select(*KEYS)
    assert want.count() == formed.count() == 80_000
    assert want.exceptAll(formed.select(*KEYS)).isEmpty()


def test_crowded_snapshots_are_split_over_salts(units):
    crowded = units.withColumn("snapshot_id", F.lit(1).cast("long")).where("report_id < 400")
    tasks, salts = pairs.pairing_tasks(crowded, hot_rows=100, task_pairs=4_000)
    assert tasks == 10 and [tuple(r) for r in salts.collect()] == [(1, 4)]
    assert pairs.pairing_tasks(crowded)[1] is None
