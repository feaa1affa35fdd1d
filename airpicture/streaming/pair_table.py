"""The pair table kept current from a folder that report files arrive in.

Spark's file source remembers in the checkpoint which files it has read, so a run
costs what its new files and their snapshots cost, not what all history would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpicture.operators.pairs import relative_positions
from airpicture.operators.units import load_units
from airpicture.plans.io import stored_table
from airpicture.streaming.common import start

PAIRS = ("snapshot_id long, report_id_from long, report_id_to long, from_clean string, callsign_to string, "
         "distance double, bearing double, altitude_differential string, numerical_aspect double, aspect string")


def stream_pair_table(reports: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                      buckets: int = 64) -> StreamingQuery:
    """Add the pairs of newly arrived reports to the table at ``table_dir``.

    With the trigger ``{"availableNow": True}`` this is a batch job that handles
    what has arrived since the last run. A snapshot that gains reports is paired
    again as a whole and replaces its earlier rows. Reports are kept by ``buckets``
    of their snapshot, so only the touched buckets are read. All folders carry the
    batch id, so a run that was stopped repeats its own work and nothing else.
    Report ids are taken to be unique within a snapshot.
    """
    base, columns, schema = table_dir.rstrip("/"), reports.columns, reports.schema
    bucket = F.pmod(F.xxhash64("snapshot_id"), F.lit(buckets)).cast("int")

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = f"{base}/reports/batch_id={batch_id}"
        batch.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(fresh)
        arrived = stored_table(spark, fresh, f"{schema.toDDL()}, bucket int")
        if arrived is None:
            return
        touched = arrived.select("bucket", "snapshot_id").distinct()
        held = [row.bucket for row in touched.select("bucket").distinct().collect()]
        known = spark.read.schema(f"{schema.toDDL()}, batch_id long, bucket int").parquet(f"{base}/reports")
        known = known.where(F.col("bucket").isin(held) & (F.col("batch_id") <= batch_id))
        units = load_units(known.join(touched, ["bucket", "snapshot_id"], "left_semi").select(*columns))
        relative_positions(units).select(*[c.split()[0] for c in PAIRS.split(", ")]).write.mode("overwrite").parquet(
            f"{base}/pairs/batch_id={batch_id}")
        touched.select("snapshot_id").write.mode("overwrite").parquet(f"{base}/done/batch_id={batch_id}")
    return start(reports.writeStream.foreachBatch(add), checkpoint_dir, trigger)


def read_pair_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pairs of every snapshot as of the last batch that completed it."""
    base = table_dir.rstrip("/")
    done = stored_table(spark, f"{base}/done", "snapshot_id long, batch_id long")
    if done is None:
        return spark.createDataFrame([], PAIRS)
    newest = done.groupBy("snapshot_id").agg(F.max("batch_id").alias("batch_id"))
    pairs = spark.read.schema(f"{PAIRS}, batch_id long").parquet(f"{base}/pairs")
    return pairs.join(newest, ["snapshot_id", "batch_id"], "left_semi").drop("batch_id")
