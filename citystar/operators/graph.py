"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a few joins and aggregations, the number of
rounds grows with the logarithm of the component size rather than its diameter, and no group is
ever collected. Rounds stop when the edges form stars - every node points at exactly one root
and no root points anywhere. Each round's edges are checkpointed to the shared folder, so the
lineage stays short and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(mins, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = (edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                .where(F.col("u") != F.col("v")))
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = (oriented.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
              .where(F.col("u") != F.col("v")))
    return spokes.unionByName(mins.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    out_degree = edges.groupBy("u").agg(F.count_distinct("v").alias("k"))
    forked = out_degree.where(F.col("k") > 1).select("u")
    chained = edges.select(F.col("v").alias("u")).join(out_degree.select("u"), "u", "left_semi")
    return forked.unionByName(chained).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Map every node of ``edges(u, v)`` (bigint ids) to the smallest node of its component.

    Returns ``(node, component)``. Self-loops are allowed and make a lone node its own component.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    current = (edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
               .where(F.col("u") != F.col("v")).distinct().checkpoint())
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (nodes.join(roots, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
