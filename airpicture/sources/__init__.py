"""Readers for the input tables, each under its declared schema."""

from airpicture.sources.tables import (
    read_feed_lines, read_ref_points, read_unit_commands, read_unit_reports, table_path,
)

__all__ = ["read_feed_lines", "read_ref_points", "read_unit_commands", "read_unit_reports", "table_path"]
