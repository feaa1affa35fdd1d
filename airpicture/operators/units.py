"""Loading unit reports: collapse re-deliveries, decode positions, key callsigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpicture.functions.coords import coordinate_reject_reason, dms_to_degrees, with_checked_coordinates
from airpicture.functions.text import callsign_key

_REPORT_FIELDS = ["session_id", "snapshot_id", "unit_id", "ts", "coalition", "type",
                  "callsign", "northing", "easting", "altitude", "heading"]

UNIT_COLUMNS = ["report_id", "session_id", "snapshot_id", "unit_id", "ts", "received_at",
                "coalition", "type", "callsign", "altitude", "heading",
                "northing_dd", "easting_dd", "coords_valid", "callsign_key"]


def first_arrivals(reports: DataFrame) -> DataFrame:
    """One row per report_id: the copy that reached the collector first.

    A re-delivered report repeats its id with a later ``received_at``. The
    minimum of a struct led by ``received_at`` picks the earliest copy (ties
    broken by content, so the choice is deterministic) and aggregates
    partially on the map side, so a heavily repeated id never lands whole in
    one task.
    """
    first = F.min(F.struct("received_at", *_REPORT_FIELDS)).alias("r")
    return reports.groupBy("report_id").agg(first).select("report_id", "r.*")


def decode_reports(reports: DataFrame) -> DataFrame:
    """Distinct reports with raw position text, decoded position and callsign key.

    The position text and callsign are decoded in the de-duplicating
    aggregate's result, once per distinct report and after the exchange, so
    the parsing is spread over all reducers and later filters on the flags
    read plain columns instead of re-parsing text.
    """
    first = F.min(F.struct("received_at", *_REPORT_FIELDS))
    agg = reports.groupBy("report_id").agg(
        first.alias("r"), dms_to_degrees(first["northing"]).alias("_lat"),
        dms_to_degrees(first["easting"]).alias("_lon"), callsign_key(first["callsign"]).alias("callsign_key"))
    flat = agg.select("report_id", "r.*", "_lat", "_lon", "callsign_key")
    return with_checked_coordinates(flat)


def load_units(reports: DataFrame) -> DataFrame:
    """The cleaned units table every later job reads."""
    return decode_reports(reports).select(*UNIT_COLUMNS)


def coordinate_rejects(decoded: DataFrame) -> DataFrame:
    """Reports whose position cannot be used, with the first reason why.

    ``decoded`` is the output of :func:`decode_reports`.
    """
    return (decoded.where(~F.col("coords_valid"))
            .select("report_id", "session_id", "snapshot_id", "northing", "easting",
                    coordinate_reject_reason("northing", "easting").alias("reason")))


def usable(units: DataFrame, coalition: str | None = None) -> DataFrame:
    """Units with a readable position, optionally of one exact coalition label."""
    cond = F.col("coords_valid")
    if coalition is not None:
        cond = cond & (F.col("coalition") == coalition)
    return units.where(cond)


# SQL (DuckDB dialect) of the position decoding and callsign key,
# used in tests. \s in this engine is ASCII white space, which is all the
# padding the feed uses.
_PART_SQL = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*'"


def _dms_sql(col: str) -> str:
    parts = f"string_split({col}, '''')"
    ok = " AND ".join(f"regexp_full_match({parts}[{i}], {_PART_SQL})" for i in (1, 2, 3))
    value = (f"CAST(trim({parts}[1], ' \t\n\r') AS DOUBLE) + CAST(trim({parts}[2], ' \t\n\r') AS DOUBLE) / 60.0"
             f" + CAST(trim({parts}[3], ' \t\n\r') AS DOUBLE) / 3600.0")
    return f"CASE WHEN len({parts}) >= 3 AND {ok} THEN {value} END"


UNITS_SQL = f"""
WITH f AS (
    SELECT * FROM unit_reports
    QUALIFY row_number() OVER (PARTITION BY report_id
                               ORDER BY received_at, session_id, snapshot_id, unit_id, ts, coalition,
                                        type, callsign, northing, easting, altitude, heading) = 1),
d AS (SELECT *, {_dms_sql('northing')} AS lat, {_dms_sql('easting')} AS lon FROM f)
SELECT report_id, session_id, snapshot_id, unit_id, ts, received_at, coalition, type, callsign, altitude, heading,
       CASE WHEN lat BETWEEN -90 AND 90 THEN lat END AS northing_dd,
       CASE WHEN lat NOT BETWEEN -90 AND 90 THEN NULL ELSE lon END AS easting_dd,
       coalesce(lat BETWEEN -90 AND 90 AND lon IS NOT NULL, false) AS coords_valid,
       lower(regexp_replace(callsign, '[^\\p{{L}}\\p{{N}}_]+', '', 'g')) AS callsign_key
FROM d
"""

COORDINATE_REJECTS_SQL = f"""
WITH f AS (
    SELECT * FROM unit_reports
    QUALIFY row_number() OVER (PARTITION BY report_id
                               ORDER BY received_at, session_id, snapshot_id, unit_id, ts, coalition,
                                        type, callsign, northing, easting, altitude, heading) = 1),
d AS (SELECT *, {_dms_sql('northing')} AS lat, {_dms_sql('easting')} AS lon FROM f)
SELECT report_id, session_id, snapshot_id, northing, easting,
       CASE WHEN northing IS NULL OR trim(northing, ' 	

') = '' THEN 'northing_missing'
            WHEN easting IS NULL OR trim(easting, ' 	

') = '' THEN 'easting_missing'
            WHEN lat IS NULL THEN 'northing_unparsed'
            WHEN lon IS NULL THEN 'easting_unparsed'
            ELSE 'latitude_out_of_range' END AS reason
FROM d WHERE NOT coalesce(lat BETWEEN -90 AND 90 AND lon IS NOT NULL, false)
"""

CALLSIGN_KEYS_SQL = r"""
SELECT callsign, lower(regexp_replace(callsign, '[^\p{L}\p{N}_]+', '', 'g')) AS callsign_key,
       count(DISTINCT report_id) AS reports, count(DISTINCT unit_id) AS units
FROM unit_reports WHERE callsign IS NOT NULL GROUP BY callsign
"""

SNAPSHOT_CENSUS_SQL = f"""
WITH u AS ({UNITS_SQL})
SELECT snapshot_id, min(session_id) AS session_id, min(ts) AS ts,
       count(*) FILTER (WHERE coords_valid AND coalition = 'blue') AS blue,
       count(*) FILTER (WHERE coords_valid AND coalition = 'red') AS red,
       count(*) FILTER (WHERE coords_valid AND NOT coalesce(coalition IN ('blue', 'red'), false)) AS other,
       count(*) FILTER (WHERE NOT coalesce(coords_valid, false)) AS unreadable,
       count(*) FILTER (WHERE coords_valid AND coalition = 'blue')
           * count(*) FILTER (WHERE coords_valid AND coalition = 'red') AS pairs
FROM u GROUP BY snapshot_id
"""

CALLSIGN_COLLISIONS_SQL = f"""
WITH u AS ({UNITS_SQL})
SELECT snapshot_id, callsign_key, count(DISTINCT unit_id) AS units, count(*) AS reports,
       count(DISTINCT callsign) AS spellings
FROM u WHERE coords_valid AND coalition = 'blue' AND callsign_key IS NOT NULL
GROUP BY snapshot_id, callsign_key HAVING count(DISTINCT unit_id) >= 2
"""

FIRST_UNIT_BY_CALLSIGN_SQL = f"""
WITH u AS ({UNITS_SQL})
SELECT snapshot_id, callsign, report_id, unit_id, northing_dd, easting_dd, altitude, heading
FROM u WHERE coords_valid AND coalition = 'blue' AND callsign IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_id, callsign ORDER BY report_id) = 1
"""
