"""Row comparison between a Spark DataFrame and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return ("n", float(v) if isinstance(v, Decimal) and v % 1 else int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if v is None:
        return ("", "")
    return ("s", str(v))


def normalize(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return normalize(tuple(r) for r in df.collect())


def duck_rows(con, sql):
    return normalize(con.execute(sql).fetchall())


def assert_same(spark_df, con, sql, name=""):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{name}: {len(got)} rows from Spark, {len(want)} from SQL\n missing: {missing}\n extra: {extra}"
        )
