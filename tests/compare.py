"""Compares a job's DataFrame with the rows of its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "purchase_lines",
    "invoice_lines",
    "payment_movements",
    "delivered_claims",
    "run_catalog",
    "findings_history",
    "audit_plan",
    "vendor_priority",
    "vendor_tax_ids",
    "download_requests",
    "download_log",
    "downloaded_archives",
    "purchase_lines_recent",
    "edited_ledger_parts",
)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v if isinstance(v, (str, datetime.date)) else str(v)


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.2f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _same(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def differences(df, tables_dir: str, sql: str, tol: float = 1e-6, limit: int = 5):
    """Differences between the job's rows and the SQL's rows, as a list of messages
    (empty when they agree as multisets, with float tolerance)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: job {got_cols} vs sql {cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(got) != len(exp):
        problems.append(f"row count differs: job {len(got)} vs sql {len(exp)}")
        gs, es = set(map(repr, got)), set(map(repr, exp))
        problems += [f"only in job: {r}" for r in sorted(gs - es)[:limit]]
        problems += [f"only in sql: {r}" for r in sorted(es - gs)[:limit]]
        return problems
    for g, e in zip(got, exp):
        if not _same(g, e, tol):
            problems.append(f"job {g} != sql {e}")
            if len(problems) >= limit:
                break
    return problems
