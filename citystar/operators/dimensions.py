"""Dimension conformance: attaching candidate attributes, applying hand corrections, review lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_by_name(rows: DataFrame, candidates: DataFrame, on: str, out_cols: list[str]) -> DataFrame:
    """Pair each row with every distinct candidate sharing its ``on`` value (exact equality).

    Rows without a candidate keep NULL attributes; a NULL name matches nothing but stays. The
    result is made distinct, so repeated candidates never repeat a row.
    """
    cands = candidates.select(on, *out_cols).distinct()
    return rows.join(cands, on, "left").distinct()


def apply_corrections(rows: DataFrame, fixes: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` on every row whose ``keys`` equal a correction's keys, NULL values included.

    Corrections whose key matches no row do nothing; repeated correction rows count once. Rows
    that become identical are collapsed. ``coalesce`` would be wrong here: a correction that sets
    NULL must win over the old value, so the match is carried as a flag.
    """
    renamed = {c: f"_fix_{c}" for c in cols}
    fix = (fixes.select(*keys, *cols).distinct()
           .withColumnsRenamed(renamed).withColumn("_fixed", F.lit(True)))
    joined = rows.join(fix, keys, "left")
    out = joined.withColumns({
        c: F.when(F.col("_fixed"), F.col(renamed[c])).otherwise(F.col(c)) for c in cols
    })
    return out.select(*rows.columns).distinct()


def shared_points(rows: DataFrame, name: str, lat: str, lon: str) -> DataFrame:
    """Names and coordinates (both non-NULL) held by more than one row, with the row count."""
    return (rows.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .groupBy(name, lat, lon).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))
