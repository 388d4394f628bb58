"""Compare a Spark result with rows computed by DuckDB as bags of rows.

Doubles compare with a relative tolerance, NaN equals NaN, and arrays compare
element by element, so summation order differences do not fail a test.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["point_lines", "points", "partial_summaries", "centroid_lines", "run_requests"]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        if not isinstance(a, (list, tuple)) or not isinstance(b, (list, tuple)) or len(a) != len(b):
            return False
        return all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _plain(v):
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_plain(r[c]) for c in cols) for r in df.collect()]


def compare(spark_rows, ref_rows, key_idx: list[int] | None = None, rel: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two bags of row tuples (empty list when they agree)."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    if key_idx:
        def key(r):
            return tuple(_norm(r[i], 12) for i in key_idx)

        a = {}
        for r in spark_rows:
            a.setdefault(key(r), []).append(r)
        b = {}
        for r in ref_rows:
            b.setdefault(key(r), []).append(r)
        for k in set(a) | set(b):
            ra, rb = a.get(k, []), b.get(k, [])
            if len(ra) != len(rb):
                problems.append(f"key {k}: {len(ra)} vs {len(rb)} rows")
            elif len(ra) == 1 and not _close(list(ra[0]), list(rb[0]), rel):
                problems.append(f"key {k}: {ra[0]} vs {rb[0]}")
            if len(problems) >= limit:
                break
        return problems
    ca = Counter(tuple(_norm(x, 9) for x in r) for r in spark_rows)
    cb = Counter(tuple(_norm(x, 9) for x in r) for r in ref_rows)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    # rows that differ only by rounding at the ninth digit: pair them by tolerance
    if only_a and len(only_a) == len(only_b) and len(only_a) < 2000:
        raw_a = [r for r in spark_rows if tuple(_norm(x, 9) for x in r) in set(only_a)]
        raw_b = [r for r in ref_rows if tuple(_norm(x, 9) for x in r) in set(only_b)]
        unmatched = list(raw_b)
        left = []
        for a in raw_a:
            hit = next((i for i, b in enumerate(unmatched) if _close(list(a), list(b), rel)), None)
            if hit is None:
                left.append(a)
            else:
                unmatched.pop(hit)
        only_a, only_b = left, unmatched
    if only_a or only_b:
        problems.append(f"{len(only_a)} rows only in spark, e.g. {only_a[:2]}; {len(only_b)} only in DuckDB, e.g. {only_b[:2]}")
    return problems


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(v) for v in r) for r in cur.fetchall()]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con
