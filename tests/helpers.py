"""Comparison helpers shared by the tests."""

import datetime as dt
import math

import duckdb

TABLES = ["unit_reports", "unit_commands", "ref_points", "feed_lines"]


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        return round(v.timestamp(), 6)
    if isinstance(v, bool):
        return v
    return v


def canon(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
