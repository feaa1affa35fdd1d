"""Jobs compared with the SQL statements kept beside them, run in DuckDB over the same tables."""

import pytest

from airpicture.operators import commands, units
from airpicture.plans import jobs
from tests.helpers import canon, duck_rows, spark_rows


def test_units_load_equals_sql(spark, data_root):
    tables_dir = f"{data_root}/odd"
    got = canon(spark_rows(jobs.units_load(spark, tables_dir)), digits=9)
    want = canon(duck_rows(tables_dir, units.UNITS_SQL), digits=9)
    assert got == want
