"""Comparison helpers: a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["uni_department", "uni_student", "uni_instructor", "uni_course", "uni_enrollment", "uni_enrollment_log",
          "citation_records", "paper_queries", "social_edges"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, places: int = 6):
    """A hashable, engine-neutral form of a value: rows and structs become tuples, floats round."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value + 0.0, places)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(norm(v, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"extra {extra}; missing {missing}")


def assert_close(df, con, sql: str, keys: int, tol: float = 1e-9) -> None:
    """Rows keyed by their first ``keys`` columns; the remaining float columns agree within ``tol``."""
    got = {tuple(r[:keys]): tuple(r[keys:]) for r in df.collect()}
    want = {tuple(r[:keys]): tuple(r[keys:]) for r in con.execute(sql).fetchall()}
    assert set(got) == set(want), (f"keys differ: {len(got)} vs {len(want)}; "
                                   f"extra {list(set(got) - set(want))[:5]}; missing {list(set(want) - set(got))[:5]}")
    for k, values in want.items():
        for x, y in zip(got[k], values):
            assert abs(x - y) <= tol, (k, got[k], values)
