"""One job per question, each reading the tables of a folder.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
jobs that maintain a table also write it (under the session's checkpoint
folder unless ``out_dir`` is given) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpicture.operators import commands as cmd
from airpicture.operators import audit, bullseye, debrief, feed_tracks, nearest, pairs, situation, spatial, tracks, tripwires, units
from airpicture.plans import maintained
from airpicture.sources import feed
from airpicture.plans.io import output_dir, stored_table, table_dir, write_parquet
from airpicture.plans.tables import Tables
from airpicture.session import materialise


def units_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load reports, collapse re-deliveries, write the units table and the rejects."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "units_load", out_dir)
    decoded = t.decoded.cache()
    try:
        written = write_parquet(decoded.select(*units.UNIT_COLUMNS), f"{out}/units")
        write_parquet(units.coordinate_rejects(decoded), f"{out}/coordinate_rejects")
    finally:
        decoded.unpersist()
    return written


def coordinate_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the reports whose position cannot be read."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "coordinate_rejects", out_dir)
    return write_parquet(units.coordinate_rejects(t.decoded), f"{out}/coordinate_rejects")


def relative_positions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the blue-red pair table of every snapshot.

    Rows are laid out by session and observer key, so a reader that asks for one
    callsign skips most files and row groups by their statistics.
    """
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "relative_positions", out_dir)
    order = ["session_id", "from_clean", "snapshot_id"]
    rows = pairs.relative_positions(t.units).repartitionByRange(*order).sortWithinPartitions(*order)
    return write_parquet(rows, f"{out}/relative_positions")


def nearest_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest.nearest_contact(Tables(spark, tables_dir).units)


def classify_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cmd.classify_commands(Tables(spark, tables_dir).commands)


def command_snapshot_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cmd.command_snapshot_match(t.commands, t.reports)


def answer_commands(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return one reply per distinct command."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "answer_commands", out_dir)
    return write_parquet(cmd.answer_commands(t.commands, t.reports, t.units), f"{out}/replies")


def command_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cmd.command_status_summary(cmd.answer_commands(t.commands, t.reports, t.units))


def contacts_for_callsign(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cmd.contacts_for_callsign(t.commands, t.reports, t.units)


def reply_hindsight_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cmd.reply_hindsight_audit(t.commands, t.reports, t.units)


def callsign_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cmd.callsign_suggestions(t.commands, t.units)


def tripwire_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the registrations that the registry lacks and return the registry."""
    t = Tables(spark, tables_dir)
    path = f"{table_dir(spark, 'tripwire_registry', out_dir)}/tripwire_registry"
    fresh, stored = tripwires.tripwire_registry(t.commands), stored_table(spark, path)
    if stored is not None:
        fresh = fresh.join(stored.select("cmd_id"), "cmd_id", "left_anti").select(*stored.columns)
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(fresh.schema).parquet(path)


def tripwire_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tripwires.tripwire_matches(t.commands, t.reports, t.units)


def tripwire_first_breach(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tripwires.tripwire_first_breach(t.commands, t.reports, t.units)


def controller_batch_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The controller's batch job end to end.

    Loads units (quarantining unreadable positions), writes the pair table,
    answers the command log, writes the tripwire registry and the tripwire
    reports, and returns the replies.
    """
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "controller_batch_run", out_dir)
    decoded = t.decoded.persist()
    try:
        write_parquet(units.coordinate_rejects(decoded), f"{out}/coordinate_rejects")
        unit_table = write_parquet(decoded.select(*units.UNIT_COLUMNS), f"{out}/units")
    finally:
        decoded.unpersist()
    write_parquet(pairs.relative_positions(unit_table), f"{out}/relative_positions")
    replies = write_parquet(cmd.answer_commands(t.commands, t.reports, unit_table), f"{out}/replies")
    write_parquet(tripwires.tripwire_registry(t.commands), f"{out}/tripwire_registry")
    write_parquet(tripwires.tripwire_report(t.commands, t.reports, unit_table), f"{out}/tripwire_reports")
    return replies.select("cmd_id", "session_id", "snapshot_id", "status", "message", "report_id_to", "distance")


# --- pair-table views -------------------------------------------------------


def lookup_projection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the compact per-contact layout as gzipped JSON lines partitioned by session."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "lookup_projection", out_dir)
    rows = pairs.relative_positions_by_session(t.units)
    schema = pairs.lookup_projection(rows).schema
    pairs.lookup_projection(rows, keep=["session_id"]).write.partitionBy("session_id").json(
        f"{out}/lookup", compression="gzip")
    return spark.read.schema(schema).json(f"{out}/lookup").select(*schema.fieldNames())


def pair_distance_haversine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.pair_distance_haversine(Tables(spark, tables_dir).units)


def first_unit_by_callsign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.first_unit_by_callsign(Tables(spark, tables_dir).units)


def same_side_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.same_side_pairs(Tables(spark, tables_dir).units)


def same_side_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest.same_side_nearest(Tables(spark, tables_dir).units)


def nearest_k_contacts(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return nearest.nearest_k_contacts(Tables(spark, tables_dir).units, k)


def nearest_contact_spherical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest.nearest_contact_spherical(Tables(spark, tables_dir).units)


def observer_picture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest.observer_picture(Tables(spark, tables_dir).units)


def threat_count_within_radius(spark: SparkSession, tables_dir: str, radius_m: float = 60000.0) -> DataFrame:
    return nearest.threat_count_within_radius(Tables(spark, tables_dir).units, radius_m)


def contacts_within_range(spark: SparkSession, tables_dir: str, radius_m: float = 60000.0) -> DataFrame:
    out = spatial.contacts_within_range(Tables(spark, tables_dir).units, radius_m)
    return out.select("snapshot_id", "report_id_from", "report_id_to", "from_clean", "callsign_to",
                      "distance", "bearing", "aspect")


def aspect_band_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.aspect_band_matrix(pairs.relative_positions(Tables(spark, tables_dir).units))


def distance_quantiles_by_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.distance_quantiles_by_aspect(pairs.relative_positions(Tables(spark, tables_dir).units))


# --- audits -----------------------------------------------------------------

def coalition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.coalition_audit(Tables(spark, tables_dir).reports)


def repeated_unit_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.repeated_unit_reports(Tables(spark, tables_dir).reports)


def callsign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.callsign_keys(Tables(spark, tables_dir).reports)


def snapshot_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.snapshot_census(Tables(spark, tables_dir).units)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.session_summary(t.reports, t.commands)


def late_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.late_report_summary(Tables(spark, tables_dir).reports)


def snapshot_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.snapshot_arrival(Tables(spark, tables_dir).reports)


def approx_units_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.approx_units_per_session(Tables(spark, tables_dir).reports)


def callsign_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.callsign_collisions(Tables(spark, tables_dir).units)


def unit_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.unit_presence(Tables(spark, tables_dir).reports)


# --- tracks -----------------------------------------------------------------

def unit_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.unit_tracks(Tables(spark, tables_dir).units)


def track_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.track_speed(Tables(spark, tables_dir).units)


def closest_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.closest_approach(Tables(spark, tables_dir).units)


def closure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.closure_rate(Tables(spark, tables_dir).units)


def aspect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.aspect_changes(Tables(spark, tables_dir).units)


def new_contacts_in_range(spark: SparkSession, tables_dir: str, radius_m: float = 60000.0) -> DataFrame:
    return tracks.new_contacts_in_range(Tables(spark, tables_dir).units, radius_m)


def pair_exposure_time(spark: SparkSession, tables_dir: str, radius_m: float = 60000.0) -> DataFrame:
    return tracks.pair_exposure_time(Tables(spark, tables_dir).units, radius_m)


def soonest_interceptor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return situation.soonest_interceptor(Tables(spark, tables_dir).units)


def track_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return situation.track_gap_fill(t.reports, t.units)


def picture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return situation.picture_changes(t.reports, _stored_contacts(t))


def mission_debrief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The debriefing of every blue aircraft, from units that are stored once."""
    t = Tables(spark, tables_dir)
    return debrief.mission_debrief(t.commands, t.reports, materialise(t.units, "units"))


# --- check-in ---------------------------------------------------------------

def checkin_roster(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the check-in roster (by session and key) and return it."""
    t = Tables(spark, tables_dir)
    fresh = cmd.checkin_roster(t.commands)
    return maintained.upsert_roster(spark, table_dir(spark, "checkin_roster", out_dir), fresh)


def checked_in_observers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cmd.checked_in_observers(t.units, cmd.checkin_roster(t.commands))


def checked_in_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    observers = cmd.checked_in_units(t.units, cmd.checkin_roster(t.commands))
    out = pairs.relative_positions(t.units, observers=observers)
    return out.select(*maintained.INCREMENTAL_COLUMNS[:1], "report_id_from", "report_id_to", "from_clean",
                      "callsign_to", "distance", "bearing", "altitude_differential", "numerical_aspect", "aspect")


# --- bullseye and groups ----------------------------------------------------

def bullseye_picture(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return bullseye.bullseye_picture(t.units, t.ref_points)


def bullseye_nearest_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return bullseye.bullseye_nearest_point(bullseye.bullseye_picture(t.units, t.ref_points))


def _stored_contacts(t: Tables) -> DataFrame:
    """The red reports that can be placed, stored because grouping reads them several times."""
    return materialise(units.usable(t.units, "red").select(
        "snapshot_id", "report_id", "session_id", "unit_id", "coalition", "altitude", "northing_dd", "easting_dd",
        "coords_valid"), "red-contacts")


def picture_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.picture_groups(_stored_contacts(Tables(spark, tables_dir)))


def group_picture_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    red = _stored_contacts(t)
    return bullseye.group_picture_readout(red, spatial.picture_groups(red), t.ref_points)


def picture_readout_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    unit_table = materialise(t.units, "units")
    groups = bullseye.group_picture_readout(unit_table, spatial.picture_groups(unit_table), t.ref_points)
    return bullseye.picture_readout_text(nearest.nearest_contact(unit_table), groups, t.ref_points)


# --- maintained tables ------------------------------------------------------

def latest_positions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all reports into the current-position table; a rerun changes nothing."""
    t = Tables(spark, tables_dir)
    return maintained.merge_latest_positions(spark, table_dir(spark, "latest_positions", out_dir), t.units)


def pair_table_incremental(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored pair table up to date with all reports received so far."""
    t = Tables(spark, tables_dir)
    return maintained.update_incremental_pairs(spark, table_dir(spark, "pair_table_incremental", out_dir), t.reports)


# --- raw feed ---------------------------------------------------------------

def feed_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse feed lines; write the parsed rows and the rejects; return the parsed rows."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "feed_parse", out_dir)
    parsed = feed.parse_lines(t.feed_lines).cache()
    try:
        written = write_parquet(parsed.where(F.col("_v").isNotNull()).select(*feed.PARSED_COLUMNS),
                                f"{out}/parsed")
        write_parquet(parsed.where(F.col("reason").isNotNull())
                      .select("line_id", "file_name", "line_no", "reason", "line"), f"{out}/rejects")
    finally:
        parsed.unpersist()
    return written


def feed_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "feed_rejects", out_dir)
    return write_parquet(feed.feed_rejects(t.feed_lines), f"{out}/rejects")


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_file_audit(Tables(spark, tables_dir).feed_lines)


def tripwire_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tripwire registration with its matching contacts nested, or a message."""
    t = Tables(spark, tables_dir)
    return tripwires.tripwire_report(t.commands, t.reports, t.units)


def feed_track_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow aircraft from file to file; write the tracks and the lines that can't be used; return the tracks."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "feed_track_build", out_dir)
    parsed = write_parquet(feed.parse_lines(t.feed_lines).drop("_v"), f"{out}/lines")
    write_parquet(parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason", "line"),
                  f"{out}/rejects")
    return write_parquet(feed_tracks.feed_tracks(parsed), f"{out}/tracks")
