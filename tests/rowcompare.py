"""Row comparison helpers: DuckDB views over a table folder and tolerant row-set equality."""

from __future__ import annotations

import math
import os

TABLES = ["auth_log", "redteam_keys", "auth_sample", "alert_queue", "triage_log", "feature_weights"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duckdb_for(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    try:
        from decimal import Decimal

        if isinstance(value, Decimal):
            return round(float(value), 9)
    except ImportError:
        pass
    return value


def rows_of(df) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> tuple[list, list]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, sorted((tuple(normalise(v) for v in r) for r in res.fetchall()), key=repr)


def same_rows(a: list, b: list, tol: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tol * max(1.0, abs(u), abs(v)):
                    return False
            elif u != v:
                return False
    return True
