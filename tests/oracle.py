"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["class_names", "experiments", "specimens", "scored_rows", "score_requests", "monitor_log", "runs", "run_params",
          "run_metrics", "model_events", "fold_scores"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        scale = max(1.0, abs(v))
        return round(v / scale, places) * scale if scale > 1e6 else round(v, places)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(values, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in values]
    return sorted(out, key=lambda t: tuple(("" if x is None else str(x)) for x in t))


def _close(a, b, tol: float = 2e-6) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, sql: str, folder: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    rel = duck(folder).sql(sql)
    names = rel.columns
    want = rows_of([dict(zip(names, t)) for t in rel.fetchall()], cols)
    if len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want)):
        return True, ""
    diff = [(g, w) for g, w in zip(got, want) if not _close(g, w)][:3]
    return False, f"spark {len(got)} rows, sql {len(want)} rows; first differences: {diff}"
