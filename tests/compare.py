"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "cellscope" / "operators" / "sql"
TABLES = ("gsm_counters", "wcdma_counters", "lte_counters", "sites", "contracts", "billing",
          "measurements", "signalling", "http_records", "survey_responses",
          "regional_measurements", "regional_sites")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v).__name__) if v is not None else "", str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     ordered: bool = False) -> None:
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"width {len(ra)} != {len(re_)}"
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"\n spark : {ra}\n duckdb: {re_}"
