"""Surrogate ids equal to a row's running position in key order, computed without a global sort.

The id of a row is the number of rows whose key sorts at or before its own (ascending, binary
string order, NULLs first). Rows tied on the key share the highest such number, so ids can skip;
on unique keys this is exactly ``row_number``.

A plain ``count(*) OVER (ORDER BY key)`` sends every row to one task. Here the rows are first
reduced to one row per distinct key with its multiplicity, range-partitioned on the key into
ordered buckets, numbered inside each bucket, and shifted by the total of all earlier buckets.
The only single-task step works on one row per bucket, so its size is bounded by the bucket
count, not by the data. The bucketed keys are checkpointed to the shared folder, so bucket
assignment happens exactly once. Range partitioning samples the keys, so a hot leading key (one state
with a third of the cities) is split across buckets rather than landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystar.session import shared_dir


def null_safe_equal(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def key_positions(df: DataFrame, keys: list[str], name: str, offset: Column | int = 0,
                  buckets: int | None = None) -> DataFrame:
    """One row per distinct key of ``df`` with ``name`` = offset + rows with key at or before it."""
    order = [F.col(k).asc_nulls_first() for k in keys]
    weights = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_weight"))
    # The bucket of each key is fixed once by a reliable checkpoint (one row per key), so the two
    # reads below - bucket totals and in-bucket numbers - always see the same bucket boundaries,
    # whatever is recomputed after a lost executor.
    shared_dir(df.sparkSession)
    ranged = (weights.repartitionByRange(_bucket_count(df, buckets), *order)
              .withColumn("_bucket", F.spark_partition_id())).checkpoint()
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.withColumn("_running", F.sum("_weight").over(inside))
    # One row per bucket: the number of rows in all earlier buckets.
    totals = numbered.groupBy("_bucket").agg(F.sum("_weight").alias("_total"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .select(*keys, (F.col("_running") + F.col("_offset") + offset_col).cast("bigint").alias(name)))


def assign_positions(df: DataFrame, keys: list[str], name: str, offset: Column | int = 0,
                     buckets: int | None = None) -> DataFrame:
    """Add ``name`` to every row of ``df``: its running position in ``keys`` order (ties share the highest)."""
    ids = key_positions(df, keys, name, offset, buckets).withColumnsRenamed({k: f"_k_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    return df.join(ids, cond).drop(*[f"_k_{k}" for k in keys])


def extend_positions(old: DataFrame, new_rows: DataFrame, keys: list[str], name: str,
                     buckets: int | None = None) -> DataFrame:
    """Give ``new_rows`` ids that keep every id already in ``old``.

    A row whose key occurs in ``old`` takes that key's old id. The other rows are numbered by
    running position among themselves, after the largest old id.
    """
    old_ids = old.groupBy(*keys).agg(F.max(name).alias(name))
    renamed = old_ids.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    kept = new_rows.join(renamed, cond, "inner").drop(*[f"_k_{k}" for k in keys])
    fresh = new_rows.join(renamed, cond, "left_anti")
    # The largest old id is one number; it is read once and becomes a literal offset.
    top = old.agg(F.max(name)).first()[0] or 0
    return kept.unionByName(assign_positions(fresh, keys, name, offset=int(top), buckets=buckets))
