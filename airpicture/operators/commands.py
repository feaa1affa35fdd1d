"""The controller's command log, answered as table jobs.

A voice command is text such as ``overlord kestrel32 bogey dope``. It is
split on white space; the first token must be the wake word, the second is
the speaker's callsign and the rest is the request. The first matching rule
decides the intent:

1. fewer than two tokens, or a wrong wake word: ``invalid_input``
2. the request contains ``bogey dope``: ``bogey_dope``
3. it contains ``tripwire``: ``tripwire`` when the last token is a number
   (signed decimal, optional exponent), else ``invalid_distance``
4. it contains ``check in``: ``check_in``
5. anything else: ``invalid_input``

Every command is answered against the picture of its session at the time it
was spoken: the latest snapshot taken at or before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpicture.functions.text import callsign_key, tokens
from airpicture.operators.nearest import nearest_contact
from airpicture.operators.pairs import opposing_candidates, with_geometry
from airpicture.operators.units import UNITS_SQL, usable
from airpicture.session import materialise

WAKE_WORD = "overlord"
# A tripwire radius: optionally signed decimal with an optional exponent.
DISTANCE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MSG_NO_CONTACT = "No red coalition targets found."
MSG_BAD_DISTANCE = "Invalid tripwire distance."
MSG_INVALID = "Invalid input."
MSG_NO_TRIPWIRE_TARGETS = "No red coalition targets within tripwire distance."


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per cmd_id; a re-sent message repeats the whole row."""
    return commands.dropDuplicates(["cmd_id"])


def classify_commands(commands: DataFrame, wake_word: str = WAKE_WORD) -> DataFrame:
    """Label each distinct command with callsign key, intent and tripwire radius.

    The text is tokenised in the de-duplicating aggregate's result, once per
    distinct command, so the rules (and any filter on the intent)
    read the token array instead of re-running the regex.
    """
    first = F.min(F.struct("session_id", "ts", "text"))
    return classify_tokens(commands.groupBy("cmd_id").agg(first.alias("r"), tokens(first["text"]).alias("_tok")), wake_word)


def classify_tokens(base: DataFrame, wake_word: str = WAKE_WORD) -> DataFrame:
    """Apply the rules to commands ``r`` with tokens ``_tok``; works on streams too."""
    tok = F.col("_tok")
    n = F.coalesce(F.size(tok), F.lit(0))
    wake_ok = (n >= 2) & (F.lower(F.get(tok, 0)) == wake_word)
    request = F.lower(F.array_join(F.slice(tok, 3, F.greatest(n - 2, F.lit(0))), " "))
    last = F.get(tok, n - 1)
    intent = (F.when(~wake_ok, "invalid_input")
              .when(request.contains("bogey dope"), "bogey_dope")
              .when(request.contains("tripwire"),
                    F.when(last.rlike(DISTANCE_PATTERN), "tripwire").otherwise("invalid_distance"))
              .when(request.contains("check in"), "check_in")
              .otherwise("invalid_input"))
    out = base.select(
        "cmd_id", F.col("r.session_id").alias("session_id"), F.col("r.ts").alias("ts"),
        F.when(wake_ok, callsign_key(F.get(tok, 1))).alias("callsign_key"), intent.alias("intent"),
        F.when(intent == "tripwire", last.try_cast("double")).alias("tripwire_distance"))
    return out


def snapshots(reports: DataFrame) -> DataFrame:
    """Every snapshot of every session with its time (least ts of its rows)."""
    return reports.groupBy("session_id", "snapshot_id").agg(F.min("ts").alias("snapshot_ts"))


def latest_snapshot_at(events: DataFrame, snaps: DataFrame, time_col: str = "ts",
                       bucket_seconds: int = 600) -> DataFrame:
    """As-of join: add the latest snapshot of the same session at or before ``time_col``.

    Adds ``snapshot_id`` and ``snapshot_ts`` (null when the session has no
    snapshot that early); ties on time go to the greater snapshot_id.

    Each snapshot owns the half-open interval from its time to the next
    snapshot's time (a window over snapshot rows only; the last one reaches
    past the session's latest event). Intervals are cut into fixed time
    buckets and the events equi-join them on (session, bucket), so events
    are never sorted per session and a busy session spreads over many
    tasks; intervals never overlap, so each event matches at most once.
    """
    bucket_us = bucket_seconds * 1_000_000
    ev_t = F.unix_micros(F.col(time_col))
    horizon = events.groupBy("session_id").agg(F.max(ev_t).alias("_last_event_us"))
    order = Window.partitionBy("session_id").orderBy("snapshot_ts", "snapshot_id")
    iv = (snaps.select("session_id", "snapshot_id", "snapshot_ts")
          .withColumn("_from", F.unix_micros("snapshot_ts"))
          .withColumn("_next", F.unix_micros(F.lead("snapshot_ts").over(order)))
          .join(horizon, "session_id", "left")
          .withColumn("_to", F.coalesce(F.col("_next"), F.col("_last_event_us") + 1))
          .where(F.col("_to") > F.col("_from")))
    iv = iv.withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("_from") / bucket_us),
                                                       F.floor((F.col("_to") - 1) / bucket_us))))
    iv = iv.select(F.col("session_id").alias("_s"), "_bucket", "_from", "_to", "snapshot_id", "snapshot_ts")
    ev = events.withColumn("_t", ev_t).withColumn("_bucket", F.floor(F.col("_t") / bucket_us))
    cond = ((F.col("session_id") == F.col("_s")) & (ev["_bucket"] == iv["_bucket"])
            & (F.col("_t") >= F.col("_from")) & (F.col("_t") < F.col("_to")))
    joined = ev.join(iv, cond, "left")
    return joined.select(*[ev[c] for c in events.columns], "snapshot_id", "snapshot_ts")


def command_snapshot_match(commands: DataFrame, reports: DataFrame) -> DataFrame:
    """The snapshot each distinct command was spoken against."""
    cmds = distinct_commands(commands).select("cmd_id", "session_id", "ts")
    return latest_snapshot_at(cmds, snapshots(reports)).select(
        "cmd_id", "session_id", "ts", "snapshot_id", "snapshot_ts")


def classified_with_snapshot(commands: DataFrame, reports: DataFrame) -> DataFrame:
    return latest_snapshot_at(classify_commands(commands), snapshots(reports))


def restricted_pairs(units: DataFrame, wanted: DataFrame, with_ts: bool = False) -> DataFrame:
    """Candidate pairs only for the (snapshot_id, callsign_key) observers in ``wanted``.

    Semi-joins cut both sides to the snapshots and keys that commands ask
    about before the product is formed.
    """
    keys = wanted.select("snapshot_id", "callsign_key").where(
        F.col("snapshot_id").isNotNull() & F.col("callsign_key").isNotNull()).distinct()
    snaps = keys.select("snapshot_id").distinct()
    observers = units.join(keys, ["snapshot_id", "callsign_key"], "left_semi")
    contacts = units.join(snaps, "snapshot_id", "left_semi")
    return opposing_candidates(contacts, observers=observers)


def _reply_status(intent: Column, has_contact: Column) -> Column:
    return (F.when(intent == "bogey_dope", F.when(has_contact, "contact").otherwise("no_contact"))
            .when(intent == "tripwire", "tripwire_set")
            .when(intent == "invalid_distance", "invalid_distance")
            .otherwise("invalid_input"))


def _reply_message(status: Column) -> Column:
    return (F.when(status == "no_contact", MSG_NO_CONTACT)
            .when(status == "invalid_distance", MSG_BAD_DISTANCE)
            .when(status == "invalid_input", MSG_INVALID))


def answer_commands(commands: DataFrame, reports: DataFrame, units: DataFrame) -> DataFrame:
    """One reply per distinct command: nearest contact, acknowledgement or error."""
    cls = classified_with_snapshot(commands, reports)
    asks = cls.where(F.col("intent") == "bogey_dope")
    nc = nearest_contact(units, pairs=restricted_pairs(units, asks))
    nc = nc.select(F.col("snapshot_id").alias("nc_snapshot_id"), F.col("from_clean").alias("nc_key"),
                   "report_id_from", "report_id_to", "callsign_to", "distance", "bearing",
                   "altitude_differential", "numerical_aspect", "aspect")
    cond = ((F.col("intent") == "bogey_dope") & (F.col("snapshot_id") == F.col("nc_snapshot_id"))
            & (F.col("callsign_key") == F.col("nc_key")))
    joined = cls.join(nc, cond, "left")
    status = _reply_status(F.col("intent"), F.col("nc_key").isNotNull())
    return (joined.withColumn("status", status)
            .withColumn("message", _reply_message(F.col("status")))
            .select("cmd_id", "session_id", "snapshot_id", "callsign_key", "status", "message",
                    "report_id_from", "report_id_to", "callsign_to", "distance", "bearing",
                    "altitude_differential", "numerical_aspect", "aspect"))


def command_status_summary(replies: DataFrame) -> DataFrame:
    """Per session and reply status, the number of replies."""
    return replies.groupBy("session_id", "status").agg(F.count(F.lit(1)).alias("commands"))


def _named_contacts(asks: DataFrame, units: DataFrame, side: str) -> DataFrame:
    """The unit named to each command and its distance, from ``units`` rows of the command's own view.

    Each command is given the reports of its snapshot as a picture of its own, named by the command.
    """
    view = asks.select("cmd_id", "snapshot_id", F.col("callsign_key").alias("asked_key"), F.col("ts").alias("asked_at"))
    seen = units.join(view, "snapshot_id")
    if side == "live":
        seen = seen.where(F.col("received_at") <= F.col("asked_at"))
    seen = seen.withColumn("snapshot_id", F.col("cmd_id"))
    pairs = opposing_candidates(seen, observers=seen.where(F.col("callsign_key") == F.col("asked_key")))
    named = units.select(F.col("report_id").alias("report_id_to"), F.col("unit_id").alias(f"{side}_unit_id"))
    return nearest_contact(seen, pairs=pairs).join(named, "report_id_to").select(
        F.col("snapshot_id").alias("cmd_id"), f"{side}_unit_id", F.col("distance").alias(f"{side}_distance"))


def reply_hindsight_audit(commands: DataFrame, reports: DataFrame, units: DataFrame) -> DataFrame:
    """For every bogey dope, the contact known when it was asked beside the one the complete reports give.

    The live side sees only reports received by the command's time. A
    snapshot, whose reports share one time, is known from the arrival of its
    first report on; the live picture is the latest snapshot known by then.
    """
    asks = classify_commands(commands).where(F.col("intent") == "bogey_dope").select(
        "cmd_id", "session_id", "ts", "callsign_key")
    known = reports.groupBy("session_id", "snapshot_id").agg(
        F.min("ts").alias("taken_at"), F.greatest(F.min("received_at"), F.min("ts")).alias("snapshot_ts"))
    latest = F.max(F.struct("taken_at", "snapshot_id")).over(Window.partitionBy("session_id").orderBy("snapshot_ts"))
    pictures = known.select("session_id", "snapshot_ts", latest["snapshot_id"].alias("snapshot_id")).distinct()
    out = asks.select("cmd_id", "session_id")
    for side, snaps in (("live", pictures), ("final", snapshots(reports))):
        matched = latest_snapshot_at(asks, snaps)
        out = (out.join(matched.select("cmd_id", F.col("snapshot_id").alias(f"{side}_snapshot_id")), "cmd_id")
               .join(_named_contacts(matched, units, side), "cmd_id", "left"))
    live, final = F.col("live_unit_id"), F.col("final_unit_id")
    outcome = (F.when(live.eqNullSafe(final), "same").when(live.isNull(), "missed")
               .when(final.isNull(), "withdrawn").otherwise("changed"))
    return out.select("cmd_id", "session_id", "live_snapshot_id", "live_unit_id", "live_distance",
                      "final_snapshot_id", "final_unit_id", "final_distance", outcome.alias("outcome"))


def _shortened(keys: Column) -> Column:
    """Every text of the array ``keys`` with each one of its characters left out."""
    without = lambda key: F.transform(F.sequence(F.lit(1), F.char_length(key)), lambda i: F.concat(
        F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.char_length(key))))
    return F.array_distinct(F.flatten(F.transform(F.filter(keys, lambda key: key != ""), without)))


def _with_deletions(keys: DataFrame, longest: int) -> DataFrame:
    """One row per text that a key of up to ``longest`` characters becomes when up to two are left out."""
    own = F.array("callsign_key")
    once = _shortened(own)
    return keys.where(F.char_length("callsign_key") <= longest).withColumn(
        "shortened", F.explode(F.array_distinct(F.concat(own, once, _shortened(once)))))


def callsign_suggestions(commands: DataFrame, units: DataFrame, longest: int = 20) -> DataFrame:
    """For every spoken callsign key that no blue unit of its session has, the known key with the fewest edits.

    An edit inserts, deletes or replaces one character; ties go to the smaller
    key. A session without known keys gives null.

    Keys up to two edits apart become equal when up to two characters of each
    are left out, so most spoken keys meet only the few known ones that share
    such a text. Spoken keys without one this near, or of more than ``longest``
    characters, are compared with all known keys of their session.
    """
    spoken = (classify_commands(commands).where(F.col("callsign_key") != "").groupBy("session_id", "callsign_key")
              .agg(F.count(F.lit(1)).alias("commands")))
    known = materialise(usable(units, "blue").where(F.col("callsign_key") != "").select("session_id", "callsign_key").distinct(),
                        "known-callsigns")
    unknown = materialise(spoken.join(known, ["session_id", "callsign_key"], "left_anti"), "unknown-callsigns")
    edits = F.levenshtein("callsign_key", "suggestion")
    closest = F.min(F.struct(edits.alias("edits"), "suggestion")).alias("best")
    columns = ["session_id", "callsign_key", "commands"]
    similar = _with_deletions(known, longest + 2).withColumnRenamed("callsign_key", "suggestion")
    near = materialise(_with_deletions(unknown, longest).join(similar, ["session_id", "shortened"]).where(edits <= 2)
                       .groupBy(*columns).agg(closest), "near-callsigns")
    rest = (unknown.join(near, ["session_id", "callsign_key"], "left_anti")
            .join(known.withColumnRenamed("callsign_key", "suggestion"), "session_id", "left").groupBy(*columns).agg(closest))
    return near.unionByName(rest).select(*columns, "best.suggestion", "best.edits")


def contacts_for_callsign(commands: DataFrame, reports: DataFrame, units: DataFrame) -> DataFrame:
    """All red contacts of the speaker's key for every bogey dope or tripwire command."""
    cls = classified_with_snapshot(commands, reports).where(F.col("intent").isin("bogey_dope", "tripwire"))
    pairs = with_geometry(restricted_pairs(units, cls))
    pairs = pairs.select(F.col("snapshot_id").alias("p_snapshot_id"), "from_clean", "report_id_from",
                         "report_id_to", "callsign_to", "distance", "aspect")
    cond = (F.col("snapshot_id") == F.col("p_snapshot_id")) & (F.col("callsign_key") == F.col("from_clean"))
    return cls.join(pairs, cond).select("cmd_id", "snapshot_id", "callsign_key", "report_id_from",
                                        "report_id_to", "callsign_to", "distance", "aspect")


def checkin_roster(commands: DataFrame) -> DataFrame:
    """Callsign keys that checked in per session, when first and how often."""
    cls = classify_commands(commands).where(F.col("intent") == "check_in")
    return (cls.groupBy("session_id", "callsign_key")
            .agg(F.min("ts").alias("first_checkin_ts"), F.count(F.lit(1)).alias("checkins")))


def checked_in_units(units: DataFrame, roster: DataFrame, observer: str = "blue") -> DataFrame:
    """Blue units whose key checked in with the controller by the report's time."""
    r = roster.select("session_id", "callsign_key", "first_checkin_ts")
    blue = usable(units, observer).where(F.col("callsign_key").isNotNull())
    return (blue.join(r, ["session_id", "callsign_key"])
            .where(F.col("first_checkin_ts") <= F.col("ts"))
            .drop("first_checkin_ts"))


def checked_in_observers(units: DataFrame, roster: DataFrame) -> DataFrame:
    return checked_in_units(units, roster).select("report_id", "session_id", "snapshot_id", "ts",
                                                  "callsign", "callsign_key")


# SQL (DuckDB dialect) stating the command jobs, used in tests.
# Python's notion of white space, spelled out for a regex engine whose \s is ASCII-only.
_WS = r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

CLASSIFY_COMMANDS_SQL = rf"""
WITH c AS (SELECT DISTINCT ON (cmd_id) cmd_id, session_id, ts, text FROM unit_commands),
t AS (SELECT *, coalesce(regexp_extract_all(text, '[^{_WS}]+'), []) AS tok FROM c),
f AS (SELECT *, len(tok) AS n, len(tok) >= 2 AND lower(tok[1]) = 'overlord' AS wake_ok,
             lower(array_to_string(tok[3:], ' ')) AS request, tok[len(tok)] AS last_tok FROM t),
g AS (SELECT *, CASE WHEN NOT wake_ok THEN 'invalid_input'
                     WHEN contains(request, 'bogey dope') THEN 'bogey_dope'
                     WHEN contains(request, 'tripwire') THEN
                          CASE WHEN regexp_full_match(last_tok, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                               THEN 'tripwire' ELSE 'invalid_distance' END
                     WHEN contains(request, 'check in') THEN 'check_in'
                     ELSE 'invalid_input' END AS intent FROM f)
SELECT cmd_id, session_id, ts,
       CASE WHEN wake_ok THEN lower(regexp_replace(tok[2], '[^\p{{L}}\p{{N}}_]+', '', 'g')) END AS callsign_key,
       intent, CASE WHEN intent = 'tripwire' THEN CAST(last_tok AS DOUBLE) END AS tripwire_distance
FROM g
"""

COMMAND_SNAPSHOT_MATCH_SQL = """
WITH c AS (SELECT DISTINCT ON (cmd_id) cmd_id, session_id, ts FROM unit_commands),
s AS (SELECT session_id, snapshot_id, min(ts) AS snapshot_ts FROM unit_reports GROUP BY session_id, snapshot_id),
m AS (SELECT c.cmd_id, c.session_id, c.ts, s.snapshot_id, s.snapshot_ts,
             row_number() OVER (PARTITION BY c.cmd_id ORDER BY s.snapshot_ts DESC NULLS LAST,
                                s.snapshot_id DESC NULLS LAST) AS rn
      FROM c LEFT JOIN s ON s.session_id = c.session_id AND s.snapshot_ts <= c.ts)
SELECT cmd_id, session_id, ts, snapshot_id, snapshot_ts FROM m WHERE rn = 1
"""

CHECKIN_ROSTER_SQL = f"""
WITH cls AS ({CLASSIFY_COMMANDS_SQL})
SELECT session_id, callsign_key, min(ts) AS first_checkin_ts, count(*) AS checkins
FROM cls WHERE intent = 'check_in' GROUP BY session_id, callsign_key
"""

TRIPWIRE_REGISTRY_SQL = f"""
WITH cls AS ({CLASSIFY_COMMANDS_SQL})
SELECT cmd_id, session_id, ts, callsign_key, tripwire_distance FROM cls WHERE intent = 'tripwire'
"""

CHECKED_IN_OBSERVERS_SQL = f"""
WITH u AS ({UNITS_SQL}), roster AS ({CHECKIN_ROSTER_SQL})
SELECT u.report_id, u.session_id, u.snapshot_id, u.ts, u.callsign, u.callsign_key
FROM u JOIN roster r ON r.session_id = u.session_id AND r.callsign_key = u.callsign_key
WHERE u.coords_valid AND u.coalition = 'blue' AND r.first_checkin_ts <= u.ts
"""
