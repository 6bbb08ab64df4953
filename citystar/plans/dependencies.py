"""Which columns of a table determine which others, up to a share of exceptions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minimal_dependencies(table: DataFrame, most_percent: float = 2.0) -> DataFrame:
    """Every smallest set of columns that determines another one: ``(determinant, dependent, n_exceptions)``.

    A set determines a column if leaving out at most ``most_percent`` of the distinct rows makes all rows agree on the column
    whenever they agree on the set. Sets are tried by size, all sets of one size in one pass, and only for columns that no
    part of the set determines. Rows are grouped, never compared in pairs. NULL is a value like any other.
    """
    spark, names = table.sparkSession, table.columns
    rows = table.distinct().select(F.array(*[F.col(f"`{c}`").cast("string") for c in names]).alias("cells")).persist()
    total, found = rows.count(), []
    for size in range(1, len(names)):
        tried = [(chosen, other) for chosen in combinations(range(len(names)), size) for other in range(len(names))
                 if other not in chosen and not any(o == other and set(c) <= set(chosen) for c, o, _ in found)]
        if not tried:
            break
        pairs = spark.createDataFrame([(k, list(chosen), other) for k, (chosen, other) in enumerate(tried)], "pair int, chosen array<int>, other int")
        # Each row counts for every pair of this size; the number of pairs depends on the columns only.
        met = rows.withColumn("pair", F.explode(F.sequence(F.lit(0), F.lit(len(tried) - 1)))).join(F.broadcast(pairs), "pair").select("pair", F.transform("chosen", lambda c: F.get("cells", c)).alias("key"), F.get("cells", F.col("other")).alias("value"))
        counts = met.groupBy("pair", "key", "value").agg(F.count(F.lit(1)).alias("n"))
        exceptions = counts.groupBy("pair", "key").agg((F.sum("n") - F.max("n")).alias("n")).groupBy("pair").agg(F.sum("n").alias("n"))
        found += [(*tried[r["pair"]], r["n"]) for r in exceptions.where(F.col("n") * 100 <= most_percent * total).collect()]
    rows.unpersist()
    return spark.createDataFrame([(",".join(names[c] for c in chosen), names[other], n) for chosen, other, n in found],
                                 "determinant string, dependent string, n_exceptions bigint")
