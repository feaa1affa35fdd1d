"""Loading the input tables of one folder once per job."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from airpicture.operators.units import decode_reports, load_units
from airpicture.sources import tables


@dataclass
class Tables:
    """Lazy handles on the tables of ``tables_dir`` and the cleaned units."""

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def reports(self) -> DataFrame:
        return self._get("reports", lambda: tables.read_unit_reports(self.spark, self.tables_dir))

    @property
    def commands(self) -> DataFrame:
        return self._get("commands", lambda: tables.read_unit_commands(self.spark, self.tables_dir))

    @property
    def ref_points(self) -> DataFrame:
        return self._get("ref_points", lambda: tables.read_ref_points(self.spark, self.tables_dir))

    @property
    def feed_lines(self) -> DataFrame:
        return self._get("feed_lines", lambda: tables.read_feed_lines(self.spark, self.tables_dir))

    @property
    def decoded(self) -> DataFrame:
        return self._get("decoded", lambda: decode_reports(self.reports))

    @property
    def units(self) -> DataFrame:
        return self._get("units", lambda: load_units(self.reports))
