"""Compare a Spark result with rows computed by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float("%.11g" % v))
    if isinstance(v, decimal.Decimal):
        return ("f", float("%.11g" % float(v))) if v == v else ("nan",)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n",)
    return ("s", str(v))


def _key(row):
    return tuple((x[0], str(x[1:])) for x in row)


def assert_same_rows(spark_df, base: str, sql: str, ordered: bool = False):
    cols, expected = duck_rows(base, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        g.sort(key=_key)
        e.sort(key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
    return len(g)
