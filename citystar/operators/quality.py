"""Data-quality checks.

Every check returns report rows ``(check, table_name, observed, passed)`` so results can be
combined, stored and gated on. ``gate`` turns a failed report into an exception after the fact;
rows already stored are not rolled back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.operators.relational import repeated_key_count


class QualityError(Exception):
    """Raised when a quality check fails; carries the report rows."""

    def __init__(self, rows: list):
        self.rows = rows
        failed = [f"{r['check']} on {r['table_name']} (observed {r['observed']})" for r in rows
                  if not r["passed"]]
        super().__init__("quality check failed: " + "; ".join(failed))


def _report(observed: DataFrame, check: str, table: str, pass_when_zero: bool) -> DataFrame:
    passed = (F.col("observed") == 0) if pass_when_zero else (F.col("observed") > 0)
    return observed.select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"),
        F.coalesce(F.col("observed").cast("bigint"), F.lit(0).cast("bigint")).alias("observed"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def check_not_empty(df: DataFrame, table: str) -> DataFrame:
    """Passes when the table has at least one row."""
    return _report(df.agg(F.count(F.lit(1)).alias("observed")), "not_empty", table, False)


def check_not_null(df: DataFrame, col: str, table: str) -> DataFrame:
    """Passes when no row has a NULL ``col``."""
    observed = df.agg(F.count_if(F.col(col).isNull()).alias("observed"))
    return _report(observed, f"not_null:{col}", table, True)


def check_unique(df: DataFrame, keys: list[str], table: str) -> DataFrame:
    """Passes when no key value occurs on more than one row; observed counts repeated key values."""
    return _report(repeated_key_count(df, keys), "unique:" + ",".join(keys), table, True)


def check_overlap(batch: DataFrame, stored: DataFrame, keys: list[str], check: str,
                  table: str) -> DataFrame:
    """Passes when at least one batch row has its ``keys`` among the stored rows.

    Each batch row counts once however many stored rows share its keys (a semi join, not a
    counted inner join). NULL keys never match; an empty batch fails.
    """
    stored_keys = stored.select(*keys).where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).distinct()
    matched = batch.select(*keys).join(stored_keys, keys, "left_semi")
    return _report(matched.agg(F.count(F.lit(1)).alias("observed")), check, table, False)


def combine(*reports: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def gate(report: DataFrame) -> list:
    """Evaluate a report (a handful of rows), raise ``QualityError`` if any check failed."""
    rows = report.collect()
    if not rows or not all(r["passed"] for r in rows):
        raise QualityError(rows)
    return rows
