"""Comparison of a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("trip_records", "trip_records_legacy", "zone_lookup", "landing_objects")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4) + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def compare(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark frame and a DuckDB statement; empty when equal."""
    got_cols = spark_df.columns
    ref = con.execute(sql).df()
    problems = []
    if list(ref.columns) != list(got_cols):
        problems.append(f"columns differ: spark {got_cols} vs sql {list(ref.columns)}")
        common = [c for c in got_cols if c in ref.columns]
    else:
        common = got_cols
    got = rows_of([r.asDict() for r in spark_df.select(*common).collect()], common)
    want = rows_of(ref[common].astype(object).where(ref[common].notna(), None).to_dict("records"), common)
    if got != want:
        extra, missing = got - want, want - got
        problems.append(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {sum(extra.values())}: {list(extra)[:limit]}; "
            f"only in sql {sum(missing.values())}: {list(missing)[:limit]}"
        )
    return problems
