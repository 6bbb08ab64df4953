"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = [
    "demographics", "temperature_readings", "airport_codes", "port_codes", "country_codes", "visa_types",
    "transport_modes", "state_codes", "city_corrections", "immigration_records",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        return value.date().isoformat() if value.time() == dt.time() else value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (int,)):
        return float(value) if abs(value) < 2**53 else value
    return value


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5):
                return False
        elif x != y:
            return False
    return True


def _match_close(extra: Counter, missing: Counter) -> tuple[Counter, Counter]:
    """Pair leftover rows that differ only by float rounding at the last kept digit."""
    extra, missing = Counter(extra), Counter(missing)
    for row in list(extra):
        for other in list(missing):
            while extra[row] and missing[other] and _close(row, other):
                extra[row] -= 1
                missing[other] -= 1
    return +extra, +missing


def compare(spark_df, sql: str, tables_dir: str, digits: int = 6) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query; empty when they agree."""
    cols, expected = duckdb_rows(sql, tables_dir)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} vs duckdb {cols}")
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(expected, digits)
    extra = missing = Counter()
    if got != want:
        extra, missing = _match_close(got - want, want - got)
    if extra or missing:
        problems.append(f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}; "
                        f"only in spark {list(extra.items())[:3]}; only in duckdb {list(missing.items())[:3]}")
    return problems
