"""Helpers for the tests: a local session, DuckDB views over the same tables,
and an order-insensitive comparison with a float tolerance."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "ledgerlens" / "plans" / "sql"

TABLES = ["app_users", "recipients", "login_events", "transfers", "fraud_labels",
          "sms_corpus", "sms_inbox", "probe_messages", "partner_transfers", "fx_rates"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "as_integer_ratio") and hasattr(b, "as_integer_ratio"):
        return a == b
    return a == b


def assert_same_rows(spark_df, cols: list[str], rows: list[tuple], key: list[str] | None = None,
                     rel=1e-9, abs_tol=1e-6):
    """Same multiset of rows (keyed when ``key`` is given), floats compared with tolerance."""
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    assert len(got) == len(rows), f"row count {len(got)} != {len(rows)}"
    if key:
        idx = [cols.index(k) for k in key]
        gm = {tuple(r[i] for i in idx): r for r in got}
        assert len(gm) == len(got), "key repeats in result"
        for r in rows:
            k = tuple(r[i] for i in idx)
            assert k in gm, f"missing key {k}"
            g = gm[k]
            for c, a, b in zip(cols, g, r):
                assert close(a, b, rel, abs_tol), f"{k} {c}: {a!r} != {b!r}"
    else:
        def sort_key(r):
            return tuple((x is None, str(_norm(x, 6))) for x in r)
        for g, r in zip(sorted(got, key=sort_key), sorted(rows, key=sort_key)):
            for c, a, b in zip(cols, g, r):
                assert close(a, b, rel, abs_tol), f"{c}: {a!r} != {b!r} in {g} vs {r}"
