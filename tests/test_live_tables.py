"""Tables that streams keep: late and repeated input, restarts, and no work repeated for old input. All rows are made up."""

import glob

from pyspark.sql import functions as F

from airpicture import schemas
from airpicture.operators.pairs import relative_positions
from airpicture.operators.units import load_units
from airpicture.sources.tables import read_unit_reports
from airpicture.streaming.alerts import read_alerts, stream_tripwire_alerts
from airpicture.streaming.common import read_command_stream, read_report_stream
from airpicture.streaming.pair_table import PAIRS, read_pair_table, stream_pair_table

ONCE = {"availableNow": True}


def land(spark, path, schema, rows):
    """Write rows as one arriving file; times are seconds."""
    names = [f.name for f in schema]
    df = spark.createDataFrame(rows, ", ".join(f"{f.name} {'long' if f.dataType.typeName() == 'timestamp' else f.dataType.simpleString()}"
                                               for f in schema))
    df.select(*[F.timestamp_seconds(n).alias(n) if schema[n].dataType.typeName() == "timestamp" else n for n in names]).coalesce(
        1).write.mode("append").parquet(path)


def report(number, snapshot, second, side, callsign, east, received=None):
    return (number, 1, snapshot, number, second, received or second + 1, side, "T-1", callsign, "0'0'0", f"{east}'0'0", 1000, 0)


def test_alerts_follow_late_reports_and_commands(spark, tmp_path):
    reports, commands, out, progress = (f"{tmp_path}/{n}" for n in ("reports", "commands", "alerts", "checkpoint"))

    def run():
        stream_tripwire_alerts(read_command_stream(spark, commands), read_report_stream(spark, reports), out, progress,
                               ONCE).awaitTermination()
        return {r.cmd_id: (r.breach_snapshot_id, r.report_id_to) for r in read_alerts(spark, out).collect()}

    # One degree of longitude at the equator is about 111 km.
    land(spark, reports, schemas.UNIT_REPORTS, [report(1, 10, 100, "blue", "Alder 1-1", 0), report(2, 10, 100, "red", "Rook", 5),
                                                report(3, 30, 300, "blue", "Alder 1-1", 0), report(4, 30, 300, "red", "Rook", 1)])
    land(spark, commands, schemas.UNIT_COMMANDS, [(1, 1, 150, "overlord alder11 tripwire 120000"), (2, 1, 150, "overlord alder11 bogey dope"),
                                                  (3, 1, 50, "overlord nobody tripwire 9")])
    assert run() == {1: (30, 4), 3: (None, None)}
    # A snapshot that arrives late holds an earlier breach; a message and a report are repeated.
    land(spark, reports, schemas.UNIT_REPORTS, [report(5, 20, 200, "blue", "alder11", 0, 900), report(6, 20, 200, "red", "Rook", 1, 900),
                                                report(4, 30, 300, "red", "Rook", 1, 901)])
    land(spark, commands, schemas.UNIT_COMMANDS, [(1, 1, 150, "overlord alder11 tripwire 120000"), (4, 1, 250, "overlord alder11 tripwire 1e6")])
    assert run() == {1: (20, 6), 3: (None, None), 4: (20, 6)}
    # Now a snapshot between the breach and command 4 is known, so that command starts later.
    land(spark, reports, schemas.UNIT_REPORTS, [report(7, 24, 240, "red", "Rook", 1, 950)])
    assert run() == {1: (20, 6), 3: (None, None), 4: (30, 4)}
    assert run() == {1: (20, 6), 3: (None, None), 4: (30, 4)}


def test_pair_table_handles_only_new_files(spark, sf001, tmp_path):
    source, table, progress = (f"{tmp_path}/{n}" for n in ("reports", "table", "checkpoint"))
    everything = read_unit_reports(spark, sf001)
    keys = ["snapshot_id", "report_id_from", "report_id_to", "aspect"]

    def run():
        stream_pair_table(read_report_stream(spark, source), table, progress, ONCE, buckets=4).awaitTermination()
        return sorted(map(tuple, read_pair_table(spark, table).select(*keys).collect()), key=str)

    def want(reports):
        return sorted(map(tuple, relative_positions(load_units(reports)).select(*keys).collect()), key=str)

    assert read_pair_table(spark, table).columns == [c.split()[0] for c in PAIRS.split(", ")]
    parts = [everything.where(F.pmod(F.xxhash64("report_id"), F.lit(3)) == i) for i in range(3)]
    parts[0].write.parquet(source)
    assert run() == want(parts[0])
    batches = len(glob.glob(f"{table}/done/*"))
    assert run() == want(parts[0]) and len(glob.glob(f"{table}/done/*")) == batches
    late = parts[1].where("snapshot_id % 7 = 0")
    late.write.mode("append").parquet(source)
    assert run() == want(parts[0].unionByName(late))
    newest = spark.read.parquet(f"{table}/done").where(F.col("batch_id") >= batches)
    assert newest.where("snapshot_id % 7 != 0").count() == 0
