"""Run a DuckDB reference query over the raw tables and compare it with a Spark result.

Values are normalized before comparing: decimals by value, instants as UTC
microseconds, doubles to 9 significant digits. Results compare as multisets
unless ``ordered`` is set.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("order_export", "product_export", "customer_export")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, dt.datetime):
        aware = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        delta = aware - _EPOCH
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Collect with instants as UTC microseconds, so no local time zone interferes."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = df.columns
    exprs = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    rows = []
    for r in df.select(*exprs).collect():
        rows.append(tuple(("ts", r[c]) if c in ts_cols and r[c] is not None else r[c] for c in cols))
    return cols, rows


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ:\nspark {s_cols}\nduck  {d_cols}"
    s = [tuple(v if isinstance(v, tuple) and v and v[0] == "ts" else _norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        s, d = sorted(s, key=_key), sorted(d, key=_key)
    if s != d:
        extra = [r for r in s if r not in d][:5]
        missing = [r for r in d if r not in s][:5]
        raise AssertionError(
            f"{len(s)} spark rows vs {len(d)} reference rows\nonly in spark: {extra}\nonly in reference: {missing}"
        )
    return len(s)
