"""Units stored in buckets of their snapshot, so that pairing them again needs no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpicture.operators.pairs import HOT_SNAPSHOT_ROWS, relative_positions, snapshot_salts
from airpicture.operators.units import load_units


def store_units(reports: DataFrame, table: str, path: str, buckets: int = 200) -> DataFrame:
    """Load ``reports`` into the new catalog table ``table`` with its files at ``path``.

    All rows of a snapshot lie in one of ``buckets`` files. Choose a number that
    leaves a bucket small enough for one task.
    """
    units = load_units(reports)
    (units.repartition(buckets, "snapshot_id").write.bucketBy(buckets, "snapshot_id").sortBy("snapshot_id")
     .option("path", path).format("parquet").saveAsTable(table))
    return reports.sparkSession.table(table)


def stored_relative_positions(spark: SparkSession, table: str, hot_rows: int = HOT_SNAPSHOT_ROWS) -> DataFrame:
    """The pair table of a stored units table.

    Both sides are read bucket by bucket and joined where they lie. Only if a
    snapshot has more than ``hot_rows`` usable reports are rows shuffled, to
    split that snapshot over several tasks.
    """
    units = spark.table(table)
    crowded = not snapshot_salts(units, hot_rows).isEmpty()
    return relative_positions(units, hot_rows=hot_rows if crowded else None)
