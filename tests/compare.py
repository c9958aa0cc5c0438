"""Compare a Spark DataFrame with the rows of a DuckDB statement over the same feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = ["subscriber_raw", "support_ticket", "payment_attempt", "survey_reply", "usage_daily", "churn_prediction"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalised_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, con, sql: str, columns: list[str] | None = None) -> tuple[bool, str]:
    """True when both give the same multiset of rows over the Spark columns (numbers to 1e-6)."""
    columns = columns or spark_df.columns
    got = normalised_rows([tuple(r[c] for c in columns) for r in spark_df.collect()])
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    if missing:
        return False, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    want = normalised_rows([tuple(r[i] for i in idx) for r in rel.fetchall()])
    if got == want:
        return True, f"{len(got)} rows equal"
    extra = [r for r in got if r not in want][:5]
    lost = [r for r in want if r not in got][:5]
    return False, f"spark {len(got)} rows vs reference {len(want)}; only spark: {extra}; only reference: {lost}"
