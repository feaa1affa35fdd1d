"""Feed-health and dictionary audits over the unit reports.

All counts are over distinct reports (re-delivered copies count once)
unless a column says otherwise. Aggregations combine partially on the map
side, so a callsign or session holding a large share of rows still spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpicture.functions.text import callsign_key
from airpicture.operators.units import first_arrivals

SIDES = ("blue", "red")
LATE_AFTER_SECONDS = 60


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def coalition_audit(reports: DataFrame) -> DataFrame:
    """Per session and raw coalition spelling: reports, units, and whether the picture uses it."""
    return (reports.groupBy("session_id", "coalition")
            .agg(F.countDistinct("report_id").alias("reports"), F.countDistinct("unit_id").alias("units"))
            .withColumn("used", F.coalesce(F.col("coalition").isin(*SIDES), F.lit(False))))


def repeated_unit_reports(reports: DataFrame) -> DataFrame:
    """Units reported under several report ids in one snapshot, and whether the copies agree.

    Re-deliveries collapse within the unit's snapshot, so an id that is used
    again elsewhere still counts here.
    """
    content = ["coalition", "type", "callsign", "northing", "easting", "altitude", "heading"]
    copies = (reports.groupBy("snapshot_id", "unit_id", "report_id")
              .agg(F.min(F.struct("received_at", *content)).alias("r")))
    per = copies.groupBy("snapshot_id", "unit_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct(F.struct(*[F.col(f"r.{c}") for c in content])).alias("_versions"),
        F.countDistinct("r.type").alias("types"))
    return (per.where(F.col("reports") >= 2)
            .select("snapshot_id", "unit_id", "reports", (F.col("_versions") == 1).alias("identical"), "types"))


def callsign_keys(reports: DataFrame) -> DataFrame:
    """Every raw callsign with its matching key and the distinct reports and units that use it."""
    counted = reports.where(F.col("callsign").isNotNull()).groupBy("callsign").agg(
        F.countDistinct("report_id").alias("reports"), F.countDistinct("unit_id").alias("units"))
    return counted.select("callsign", callsign_key("callsign").alias("callsign_key"), "reports", "units")


def snapshot_census(units: DataFrame) -> DataFrame:
    """Per snapshot: usable units by side, unreadable positions and pairs needed."""
    valid = F.col("coords_valid")
    blue = valid & (F.col("coalition") == "blue")
    red = valid & (F.col("coalition") == "red")
    other = valid & ~F.coalesce(F.col("coalition").isin(*SIDES), F.lit(False))
    out = units.groupBy("snapshot_id").agg(
        F.min("session_id").alias("session_id"), F.min("ts").alias("ts"),
        F.count(F.when(blue, 1)).alias("blue"), F.count(F.when(red, 1)).alias("red"),
        F.count(F.when(other, 1)).alias("other"), F.count(F.when(~valid, 1)).alias("unreadable"))
    return out.withColumn("pairs", F.col("blue") * F.col("red"))


def session_summary(reports: DataFrame, commands: DataFrame) -> DataFrame:
    """One overview row per session found in either table."""
    rep = reports.groupBy("session_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("snapshot_id").alias("snapshots"), F.countDistinct("unit_id").alias("units"),
        F.countDistinct(F.when(F.col("coalition") == "blue", F.col("unit_id"))).alias("blue_units"),
        F.countDistinct(F.when(F.col("coalition") == "red", F.col("unit_id"))).alias("red_units"))
    cmd = commands.groupBy("session_id").agg(F.countDistinct("cmd_id").alias("commands"))
    out = rep.join(cmd, "session_id", "full")
    counts = ["snapshots", "units", "blue_units", "red_units", "commands"]
    return out.select("session_id", "first_ts", "last_ts",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def _per_report_arrival(reports: DataFrame, scope: str) -> DataFrame:
    """Per (scope, report_id): copies received and the first arrival with its ts.

    ``scope`` is session_id or snapshot_id, so a report id reused elsewhere
    is counted in each place it occurs.
    """
    other = "snapshot_id" if scope == "session_id" else "session_id"
    return (reports.groupBy(scope, "report_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("received_at", "ts", other)).alias("a"))
            .select(scope, "report_id", "copies", "a.*"))


def late_report_summary(reports: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per session: rows, re-deliveries and how late first arrivals are."""
    per = _per_report_arrival(reports, "session_id").withColumn("lag", seconds_between("received_at", "ts"))
    out = per.groupBy("session_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("lag") > late_after, 1)).alias("late"), F.max("lag").alias("max_lag_seconds"))
    return out.select("session_id", "rows", "reports", (F.col("rows") - F.col("reports")).alias("redelivered"),
                      "late", "max_lag_seconds", (F.col("late") / F.col("reports")).alias("p_late"))


def snapshot_arrival(reports: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """When each snapshot became complete at the collector.

    The snapshot's ts is spread to its reports with a window on the same
    partitioning the final aggregation uses, so only one exchange by
    snapshot is needed.
    """
    per = _per_report_arrival(reports, "snapshot_id").withColumn(
        "snap_ts", F.min("ts").over(Window.partitionBy("snapshot_id")))
    late = seconds_between("received_at", "snap_ts") > late_after
    snap = per.groupBy("snapshot_id").agg(
        F.min("session_id").alias("session_id"), F.min("snap_ts").alias("ts"), F.count(F.lit(1)).alias("reports"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
        F.count(F.when(late, 1)).alias("late_reports"))
    return snap.select("snapshot_id", "session_id", "ts", "reports", "first_received_at", "last_received_at",
                       seconds_between("last_received_at", "ts").alias("complete_after_seconds"), "late_reports")


def approx_units_per_session(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per session: exact rows, estimated distinct units and distinct blue observer keys."""
    blue_key = F.when(F.col("coalition") == "blue", callsign_key("callsign"))
    return reports.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("unit_id", rsd).alias("units_estimate"),
        F.approx_count_distinct(blue_key, rsd).alias("keys_estimate"))


def callsign_collisions(units: DataFrame) -> DataFrame:
    """Observer keys shared by several blue units in one snapshot."""
    blue = units.where(F.col("coords_valid") & (F.col("coalition") == "blue") & F.col("callsign_key").isNotNull())
    out = blue.groupBy("snapshot_id", "callsign_key").agg(
        F.countDistinct("unit_id").alias("units"), F.count(F.lit(1)).alias("reports"),
        F.countDistinct("callsign").alias("spellings"))
    return out.where(F.col("units") >= 2)


def unit_presence(reports: DataFrame) -> DataFrame:
    """Per unit and session: first and last seen, snapshots present, spanned and missed.

    ``spanned`` counts the session's snapshots with ts in [first_ts, last_ts].
    It is read off a running count of snapshots in one time-ordered pass per
    session: count(ts <= last_ts) - count(ts < first_ts).
    """
    per_unit = reports.groupBy("session_id", "unit_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("snapshot_id").alias("present"), F.countDistinct("report_id").alias("reports"))
    snaps = reports.groupBy("session_id", "snapshot_id").agg(F.min("ts").alias("t"))
    marks = (snaps.select("session_id", "t", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("unit_id"))
             .unionByName(per_unit.select("session_id", F.col("first_ts").alias("t"), F.lit(-1).alias("kind"),
                                          "unit_id"))
             .unionByName(per_unit.select("session_id", F.col("last_ts").alias("t"), F.lit(1).alias("kind"),
                                          "unit_id")))
    w = (Window.partitionBy("session_id").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = marks.withColumn("n", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(w)).where(
        F.col("kind") != 0)
    spans = counted.groupBy("session_id", "unit_id").agg(
        (F.max(F.when(F.col("kind") == 1, F.col("n"))) - F.max(F.when(F.col("kind") == -1, F.col("n"))))
        .cast("long").alias("spanned"))
    out = per_unit.join(spans, ["session_id", "unit_id"])
    return out.select("session_id", "unit_id", "first_ts", "last_ts", "present", "spanned",
                      (F.col("spanned") - F.col("present")).alias("missed"), "reports")


def aspect_band_matrix(pairs: DataFrame) -> DataFrame:
    """Per session, pair counts and distance statistics by aspect class and altitude band."""
    return pairs.groupBy("session_id", "aspect", "altitude_differential").agg(
        F.count(F.lit(1)).alias("pairs"), F.min("distance").alias("min_distance"),
        F.avg("distance").alias("mean_distance"), F.max("distance").alias("max_distance"))


def distance_quantiles_by_aspect(pairs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th distance percentiles per aspect class.

    ``percentile_approx`` merges fixed-size summaries, so the whole pair
    volume is never sorted; with ``accuracy`` 1000 each returned rank is
    within 0.1% of the exact one.
    """
    q = F.percentile_approx("distance", [0.1, 0.5, 0.9], accuracy)
    out = pairs.where(F.col("distance").isNotNull()).groupBy("aspect").agg(
        F.count(F.lit(1)).alias("pairs"), q.alias("q"))
    return out.select("aspect", "pairs", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


# SQL (DuckDB dialect, tables as views under their names) stating
# the same results, used to test the jobs above.

COALITION_AUDIT_SQL = """
SELECT session_id, coalition, count(DISTINCT report_id) AS reports, count(DISTINCT unit_id) AS units,
       coalesce(coalition IN ('blue', 'red'), false) AS used
FROM unit_reports GROUP BY session_id, coalition
"""

REPEATED_UNIT_REPORTS_SQL = """
WITH copies AS (
    SELECT * FROM unit_reports
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, unit_id, report_id
                               ORDER BY received_at, coalition NULLS FIRST, type NULLS FIRST, callsign NULLS FIRST,
                                        northing NULLS FIRST, easting NULLS FIRST, altitude NULLS FIRST,
                                        heading NULLS FIRST) = 1)
SELECT snapshot_id, unit_id, count(*) AS reports,
       count(DISTINCT (coalition, type, callsign, northing, easting, altitude, heading)) = 1 AS identical,
       count(DISTINCT type) AS types
FROM copies GROUP BY snapshot_id, unit_id HAVING count(*) >= 2
"""

SESSION_SUMMARY_SQL = """
WITH r AS (
    SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT snapshot_id) AS snapshots,
           count(DISTINCT unit_id) AS units,
           count(DISTINCT CASE WHEN coalition = 'blue' THEN unit_id END) AS blue_units,
           count(DISTINCT CASE WHEN coalition = 'red' THEN unit_id END) AS red_units
    FROM unit_reports GROUP BY session_id),
c AS (SELECT session_id, count(DISTINCT cmd_id) AS commands FROM unit_commands GROUP BY session_id)
SELECT coalesce(r.session_id, c.session_id) AS session_id, r.first_ts, r.last_ts,
       coalesce(r.snapshots, 0) AS snapshots, coalesce(r.units, 0) AS units,
       coalesce(r.blue_units, 0) AS blue_units, coalesce(r.red_units, 0) AS red_units,
       coalesce(c.commands, 0) AS commands
FROM r FULL OUTER JOIN c ON r.session_id = c.session_id
"""

LATE_REPORT_SUMMARY_SQL = """
WITH first_arrivals AS (
    SELECT * FROM unit_reports
    QUALIFY row_number() OVER (PARTITION BY session_id, report_id ORDER BY received_at, ts) = 1),
lagged AS (SELECT session_id, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag FROM first_arrivals),
per AS (SELECT session_id, count(*) AS reports, count(*) FILTER (WHERE lag > 60) AS late,
               max(lag) AS max_lag_seconds FROM lagged GROUP BY session_id),
raw AS (SELECT session_id, count(*) AS rows FROM unit_reports GROUP BY session_id)
SELECT per.session_id, raw.rows, per.reports, raw.rows - per.reports AS redelivered, per.late,
       per.max_lag_seconds, per.late / per.reports AS p_late
FROM per JOIN raw USING (session_id)
"""

SNAPSHOT_ARRIVAL_SQL = """
WITH first_arrivals AS (
    SELECT * FROM unit_reports
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, report_id ORDER BY received_at, ts, session_id) = 1),
snap AS (SELECT snapshot_id, min(ts) AS snap_ts FROM first_arrivals GROUP BY snapshot_id)
SELECT f.snapshot_id, min(f.session_id) AS session_id, min(s.snap_ts) AS ts, count(*) AS reports,
       min(f.received_at) AS first_received_at, max(f.received_at) AS last_received_at,
       (epoch_us(max(f.received_at)) - epoch_us(min(s.snap_ts))) / 1e6 AS complete_after_seconds,
       count(*) FILTER (WHERE (epoch_us(f.received_at) - epoch_us(s.snap_ts)) / 1e6 > 60) AS late_reports
FROM first_arrivals f JOIN snap s USING (snapshot_id) GROUP BY f.snapshot_id
"""

UNIT_PRESENCE_SQL = """
WITH per AS (
    SELECT session_id, unit_id, min(ts) AS first_ts, max(ts) AS last_ts,
           count(DISTINCT snapshot_id) AS present, count(DISTINCT report_id) AS reports
    FROM unit_reports GROUP BY session_id, unit_id),
snaps AS (SELECT session_id, snapshot_id, min(ts) AS t FROM unit_reports GROUP BY session_id, snapshot_id)
SELECT p.session_id, p.unit_id, p.first_ts, p.last_ts, p.present,
       (SELECT count(*) FROM snaps s WHERE s.session_id = p.session_id AND s.t BETWEEN p.first_ts AND p.last_ts)
           AS spanned,
       (SELECT count(*) FROM snaps s WHERE s.session_id = p.session_id AND s.t BETWEEN p.first_ts AND p.last_ts)
           - p.present AS missed,
       p.reports
FROM per p
"""
