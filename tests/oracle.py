"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["courses", "fx_rates", "learners", "enrollments", "activity", "quiz_attempts",
          "ratings", "forum_posts", "payments", "experiment_assignments", "profile_changes",
          "customer", "orders", "lineitem", "part", "supplier", "nation", "region"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    from decimal import Decimal
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return float(a) == float(b)
    return a == b


def assert_same(spark_df, sql: str, base_dir: str, rel: float = 1e-7, abs_: float = 1e-7,
                key: list[str] | None = None) -> int:
    """Assert equal rows (as multisets), compared column by column with tolerance."""
    got = spark_df.toPandas()
    want = duck(base_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    if key:
        got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
        want = want.sort_values(key, kind="mergesort").reset_index(drop=True)
        g_rows, w_rows = _rows(got), _rows(want)
    else:
        g_rows, w_rows = sorted(_rows(got), key=_key), sorted(_rows(want), key=_key)
    bad = []
    for g, w in zip(g_rows, w_rows):
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            bad.append((g, w))
    assert not bad, f"{len(bad)} differing rows, e.g. spark {bad[0][0]} vs sql {bad[0][1]}"
    return len(g_rows)
