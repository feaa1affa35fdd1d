"""Tripwire alerts from live reports and commands, with Spark keeping the state.

Every session has its own state: the units of its snapshots, each observer key's
nearest contact per snapshot, and its tripwires with the alert last raised. A
micro-batch measures only the snapshots that it brings reports of and looks again
only at tripwires that these can change, so its work follows its new rows and not
the length of the session. A session's state is as large as the session's reports.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from airpicture.functions.coords import with_decimal_coordinates
from airpicture.functions.geodesy import geodesic_distance_np
from airpicture.functions.text import callsign_key, tokens
from airpicture.operators.commands import classify_tokens
from airpicture.streaming.common import start

ALERT_COLUMNS = ["cmd_id", "callsign_key", "breach_snapshot_id", "breach_ts", "report_id_to", "distance"]
ALERTS = ("cmd_id long, callsign_key string, breach_snapshot_id long, breach_ts timestamp, report_id_to long, "
          "distance double")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def nearest_by_key(units: list[tuple]) -> dict[str, tuple[float, int, int]]:
    """Per observer key, the distance and report ids of its nearest contact in one snapshot.

    Units are (report id, is red, key, latitude, longitude). Ties go to the
    smaller observer report, then the smaller contact report.
    """
    blue = sorted(u for u in units if not u[1] and u[2] is not None)
    red = sorted((u for u in units if u[1]), key=lambda u: u[0])
    if not blue or not red:
        return {}
    lat1, lon1 = np.array([u[3:] for u in blue], float).T.repeat(len(red), axis=1)
    lat2, lon2 = np.tile(np.array([u[3:] for u in red], float).T, len(blue))
    distance = geodesic_distance_np(lat1, lon1, lat2, lon2).reshape(len(blue), len(red))
    best: dict[str, tuple[float, int, int]] = {}
    for unit, at, row in zip(blue, distance.argmin(axis=1), distance, strict=True):
        found = (float(row[at]), unit[0], red[at][0])
        best[unit[2]] = min(best.get(unit[2], found), found)
    return best


def first_breach(nearest: dict[int, tuple], since: int | None, radius: float) -> tuple | None:
    """(time, snapshot, distance, observer report, contact report) of the first breach from ``since`` on."""
    return min(((ts, snapshot, *found) for snapshot, (ts, *found) in nearest.items()
                if (since is None or ts >= since) and found[0] <= radius), default=None)


class TripwireWatch(StatefulProcessor):
    """Raises, and corrects, the first breach of every tripwire of one session."""

    def init(self, handle) -> None:
        self.snapshots = handle.getMapState("snapshots", "snapshot_id long", "content binary")
        self.nearest = handle.getMapState("nearest", "callsign_key string", "content binary")
        self.wires = handle.getMapState("wires", "cmd_id long", "content binary")
        self.times = handle.getValueState("times", "content binary")

    @staticmethod
    def _load(value, empty):
        return empty if value is None else pickle.loads(value[0])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows), ignore_index=True)
        known = self._load(self.times.get(), {})
        touched = self._add_reports(frame[frame.cmd_id.isna()], known)
        self.times.update((pickle.dumps(known),))
        for row in frame[frame.cmd_id.notna()].itertuples(index=False):
            if not self.wires.containsKey((int(row.cmd_id),)):
                self.wires.updateValue((int(row.cmd_id),), (pickle.dumps((row.callsign_key, row.tripwire_distance, int(row.ts_us), None, None)),))
        alerts = self._check_wires(sorted(known.values()), touched)
        yield pd.DataFrame(alerts, columns=ALERT_COLUMNS).astype({"breach_snapshot_id": "Int64", "report_id_to": "Int64"})

    def _add_reports(self, reports: pd.DataFrame, known: dict[int, int]) -> dict[str, dict]:
        """Store reports and measure their snapshots anew; returns the nearest contacts of all keys this can change."""
        touched: dict[str, dict] = {}
        for snapshot, arrived in reports.groupby("snapshot_id"):
            snapshot = int(snapshot)
            units = self._load(self.snapshots.getValue((snapshot,)) if self.snapshots.containsKey((snapshot,)) else None, {})
            before = {u[3] for u in units.values() if u[1] and u[2] == "blue"}
            for r in arrived.itertuples(index=False):
                copy = (int(r.received_us), bool(r.coords_valid), r.coalition, r.callsign_key, r.northing_dd, r.easting_dd)
                if int(r.report_id) not in units or copy[0] < units[int(r.report_id)][0]:
                    units[int(r.report_id)] = copy
            known[snapshot] = min(int(arrived.ts_us.min()), known.get(snapshot, 1 << 62))
            self.snapshots.updateValue((snapshot,), (pickle.dumps(units),))
            found = nearest_by_key([(i, side == "red", k, lat, lon) for i, (_, ok, side, k, lat, lon) in units.items()
                                    if ok and side in ("blue", "red")])
            for name in before | set(found):
                if name is None:
                    continue
                if name not in touched:
                    touched[name] = self._load(self.nearest.getValue((name,)) if self.nearest.containsKey((name,)) else None, {})
                touched[name].pop(snapshot, None)
                if name in found:
                    touched[name][snapshot] = (known[snapshot], *found[name])
        for name, nearest in touched.items():
            self.nearest.updateValue((name,), (pickle.dumps(nearest),))
        return touched

    def _check_wires(self, times: list[int], touched: dict[str, dict]) -> list[tuple]:
        """The alerts of tripwires that are new or whose first breach has changed."""
        alerts, changed = [], []
        for (cmd_id,), value in self.wires.iterator():
            name, radius, spoken, since, alert = pickle.loads(value[0])
            at = bisect_right(times, spoken)
            now = times[at - 1] if at else None
            if alert is not None and now == since and name not in touched:
                continue
            if name not in touched:
                touched[name] = self._load(self.nearest.getValue((name,)) if self.nearest.containsKey((name,)) else None, {})
            breach = first_breach(touched[name], now, radius) or ()
            changed.append((cmd_id, (name, radius, spoken, now, breach)))
            if breach != alert:
                ts, snapshot, distance, _, contact = breach or (None,) * 5
                alerts.append((cmd_id, name, snapshot, pd.Timestamp(ts, unit="us") if breach else pd.NaT, contact, distance))
        for cmd_id, wire in changed:
            self.wires.updateValue((cmd_id,), (pickle.dumps(wire),))
        return alerts

    def close(self) -> None:
        pass


def stream_tripwire_alerts(commands: DataFrame, reports: DataFrame, table_dir: str, checkpoint_dir: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the first breach of every tripwire current in the table at ``table_dir``.

    Tripwires and reports may arrive in any order. A late report that reveals an
    earlier breach replaces the later one; a repeated message or re-delivered
    report changes nothing. Each micro-batch adds only the alerts it changes, in
    a folder of its own that a replay overwrites. Report ids are taken to be
    unique within a snapshot. Read the table with :func:`read_alerts`.
    """
    wires = classify_tokens(commands.select("cmd_id", F.struct("session_id", "ts", "text").alias("r"), tokens("text").alias("_tok")))
    wires = wires.where(F.col("intent") == "tripwire").select(
        "session_id", "cmd_id", "callsign_key", "tripwire_distance", F.unix_micros("ts").alias("ts_us"))
    units = with_decimal_coordinates(reports).select(
        "session_id", callsign_key("callsign").alias("callsign_key"), F.unix_micros("ts").alias("ts_us"), "snapshot_id", "report_id",
        F.unix_micros("received_at").alias("received_us"), "coalition", "coords_valid", "northing_dd", "easting_dd")
    events = wires.unionByName(units, allowMissingColumns=True)
    alerts = events.groupBy("session_id").transformWithStateInPandas(TripwireWatch(), ALERTS, "Update", "None")

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")

    spark = commands.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the query keeps the setting it starts with
    try:
        return start(alerts.writeStream.outputMode("update").foreachBatch(add), checkpoint_dir, trigger)
    finally:
        spark.conf.set(STATE_STORE, before)


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alert of every tripwire as it stands now."""
    alert = F.struct(*ALERT_COLUMNS[1:])
    changes = spark.read.schema(f"{ALERTS}, batch_id long").parquet(table_dir)
    return changes.groupBy("cmd_id").agg(F.max_by(alert, "batch_id").alias("alert")).select("cmd_id", "alert.*")
