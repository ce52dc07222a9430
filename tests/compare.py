"""Comparing a job's rows with rows of its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(job_cols, job_rows, ref_cols, ref_rows, limit: int = 5) -> str | None:
    if list(job_cols) != list(ref_cols):
        return f"columns differ: {job_cols} vs {ref_cols}"
    a, b = multiset(job_rows), multiset(ref_rows)
    if a == b:
        return None
    only_job = list((a - b).elements())[:limit]
    only_ref = list((b - a).elements())[:limit]
    return (f"{sum(a.values())} job rows vs {sum(b.values())} reference rows; "
            f"only in job: {only_job}; only in reference: {only_ref}")
