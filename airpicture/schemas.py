"""Declared schemas of the input tables and the feed."""

from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

UNIT_REPORTS = StructType([
    StructField("report_id", LongType()),
    StructField("session_id", LongType()),
    StructField("snapshot_id", LongType()),
    StructField("unit_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("coalition", StringType()),
    StructField("type", StringType()),
    StructField("callsign", StringType()),
    StructField("northing", StringType()),
    StructField("easting", StringType()),
    StructField("altitude", IntegerType()),
    StructField("heading", IntegerType()),
])

UNIT_COMMANDS = StructType([
    StructField("cmd_id", LongType()),
    StructField("session_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("text", StringType()),
])

REF_POINTS = StructType([
    StructField("point_id", LongType()),
    StructField("name", StringType()),
    StructField("northing_dd", DoubleType()),
    StructField("easting_dd", DoubleType()),
])

FEED_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("arrived_at", TimestampType()),
    StructField("line", StringType()),
])

# The seven unit fields of one feed line (one JSON object per line).
FEED_UNIT_FIELDS = ["coalition", "type", "callsign", "northing", "easting", "altitude", "heading"]

# Cleaned units table written by the load job.
UNITS = StructType([
    StructField("report_id", LongType()),
    StructField("session_id", LongType()),
    StructField("snapshot_id", LongType()),
    StructField("unit_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("coalition", StringType()),
    StructField("type", StringType()),
    StructField("callsign", StringType()),
    StructField("altitude", IntegerType()),
    StructField("heading", IntegerType()),
    StructField("northing_dd", DoubleType()),
    StructField("easting_dd", DoubleType()),
    StructField("coords_valid", BooleanType()),
    StructField("callsign_key", StringType()),
])
