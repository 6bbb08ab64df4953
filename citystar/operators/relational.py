"""Small relational building blocks shared by the table builders and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystar.session import new_work_dir


def repeated_key_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, ``observed``: how many key values occur on more than one row (NULL is a value)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("observed"))


def values_hash(df: DataFrame) -> Column:
    """A hash of all values of a row of ``df``. Hashes pass over NULL, so it also covers which values are NULL."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def groups_with_more_than(df: DataFrame, keys: list[str], min_count: int = 1,
                          name: str = "n_rows") -> DataFrame:
    """Groups holding more than ``min_count`` rows, with their row count (``HAVING`` in SQL)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > min_count))


def matched_flag(df: DataFrame, keys: DataFrame, on: list[tuple[Column, str]], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether a row of ``df`` has at least one equal row in ``keys``.

    ``on`` pairs an expression over ``df`` with a column of ``keys``. The key set is made distinct
    first, so the left join never multiplies rows; equality never matches NULL.
    """
    names = [f"_{flag}_{i}" for i in range(len(on))]
    key_set = keys.select(*[F.col(c).alias(n) for (_, c), n in zip(on, names)]).distinct()
    key_set = key_set.withColumn(flag, F.lit(True))
    cond = None
    for (expr, _), n in zip(on, names):
        term = expr == F.col(n)
        cond = term if cond is None else cond & term
    joined = df.join(key_set, cond, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(*names)


def first_failing(reasons: list[tuple[Column, str]]) -> Column:
    """The label of the first failing test, in order; NULL when every test passes."""
    expr = None
    for failed, label in reasons:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr


def stored_copy(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that joins know its size."""
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Up to so many keys are sent to every executor rather than shuffling all facts to them.
BROADCAST_KEYS = 2_000_000


def few_or_many(keys: DataFrame) -> DataFrame:
    """Stored ``keys`` to join with: broadcast up to a fixed number of them, otherwise as Spark decides."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def first_landing(facts: DataFrame, key: str = "record_id", suspects: DataFrame | None = None) -> DataFrame:
    """Keep the facts landed in their key's earliest folder (``folder_date`` column).

    Facts without a folder date never landed and are left out; facts with a NULL key cannot match
    an earlier one and stay. Only keys found in several folders need a comparison. They come from a
    partial aggregation, so a key repeated on a third of the rows is combined map-side, and are
    stored first: with their number known, the join broadcasts them when they are few and the facts
    need no shuffle; otherwise adaptive execution splits a skewed key.
    ``suspects`` holds all facts whose key may be in several folders, where those are cheaper to come by than all facts.
    """
    seen = (facts if suspects is None else suspects).where(F.col("folder_date").isNotNull() & F.col(key).isNotNull())
    folders = seen.groupBy(F.col(key).alias("_first_key")).agg(F.min("folder_date").alias("_first_folder"), F.max("folder_date").alias("_last_folder"))
    earliest = stored_copy(folders.where(F.col("_first_folder") < F.col("_last_folder")).drop("_last_folder"), "delivered-again")
    landed = facts.where(F.col("folder_date").isNotNull())
    joined = landed.join(few_or_many(earliest), landed[key] == earliest["_first_key"], "left")
    return (joined.where(F.col("_first_key").isNull() | (F.col("folder_date") == F.col("_first_folder")))
            .drop("_first_key", "_first_folder"))
