"""Parquet readers for the four tables of an air-picture feed.

Every reader applies the declared schema, so a file with extra columns or a
different column order still loads the same way, and column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpicture import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_unit_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw unit reports: one row per unit per snapshot, as received."""
    return _read(spark, tables_dir, "unit_reports", schemas.UNIT_REPORTS)


def read_unit_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recognised voice commands, one row per message (re-sent copies included)."""
    return _read(spark, tables_dir, "unit_commands", schemas.UNIT_COMMANDS)


def read_ref_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named reference points (bullseyes) in decimal degrees."""
    return _read(spark, tables_dir, "ref_points", schemas.REF_POINTS)


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON-lines feed, one row per line of a snapshot file."""
    return _read(spark, tables_dir, "feed_lines", schemas.FEED_LINES)
