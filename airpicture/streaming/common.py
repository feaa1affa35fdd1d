"""Shared pieces of the streaming jobs: sources, triggers and replay-safe sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from airpicture import schemas

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
# What a micro-batch reads at most, unless its number of files is limited. Every
# batch has a fixed cost, so small files are read many at a time.
BATCH_BYTES = 64 << 20

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _file_reader(spark: SparkSession, max_files_per_trigger: int | None) -> DataStreamReader:
    """A reader of arriving files, however old they are and however many there are.

    The session is left with fewer tasks for looking files up: Spark starts one
    per file otherwise, in every micro-batch, and reads the setting while the query runs.
    """
    spark.conf.set(LISTING_TASKS, str(min(64, int(spark.conf.get(LISTING_TASKS)))))
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    # maxFileAge is lifted: a file that lands late must still be read however
    # old its modification time is relative to files already seen.
    return spark.readStream.option("maxFileAge", "3650d").option(limit[0], str(limit[1]))


def read_feed_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving JSON-lines files as one row per line.

    Files are expected at ``<landing_dir>/<server>/<snapshot file>.jsonl``;
    ``file_name`` is that relative path. Each file is read whole (a file is
    one snapshot, written once) and split into lines, numbered from 1, so a
    snapshot is always processed within one micro-batch.
    """
    files = _file_reader(spark, max_files_per_trigger).format("text").option("wholetext", "true").load(
        f"{landing_dir.rstrip('/')}/*/*.jsonl")
    files = files.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.regexp_replace("value", r"\n\z", "").alias("content"))
    return files.select("file_name", "arrived_at",
                        F.posexplode(F.split("content", "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "arrived_at", "line")


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream under a declared schema."""
    return _file_reader(spark, max_files_per_trigger).schema(schema).parquet(path)


def read_report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, path, schemas.UNIT_REPORTS, max_files_per_trigger)


def read_command_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, path, schemas.UNIT_COMMANDS, max_files_per_trigger)


def batch_writer(sink_dir: str, build: Callable[[DataFrame], DataFrame], fmt: str = "json") -> Callable:
    """A ``foreachBatch`` function writing ``build(batch)`` to ``<sink>/batch_id=<n>``.

    The folder of a batch is overwritten if that batch is replayed after a
    failure, so every batch lands exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").format(fmt).save(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def start(df_or_writer, checkpoint_dir: str, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    writer = df_or_writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()
