"""Exact top-k inner products with one KD-tree for each shard of the vectors.

Each shard splits its vectors at medians into leaves with tight bounding boxes. The largest inner product
that a box allows bounds its leaf, so a query visits leaves from the best bound on and stops where the
bound falls below its k-th best score. A query is first searched in its own shard; the k-th score found
there goes with it to all other shards. Queries travel in blocks, and each pair of block and shard is a
task of its own.

Components are scaled and rounded down to integers, so scores are exact. Vectors that are null or hold null
or non-finite components take no part, nor do rows without an id; of rows that share an id one is used.
Vectors of different length aren't compared. Ties go to the smaller id. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 10_000
BLOCK_QUERIES = 2_000
LEAF_VECTORS = 128
_TREE = "width int, shard int, ids binary, vectors binary, leaves binary, low binary, high binary"
_HITS = "query_id long, vec_id long, score long"
_NONE = np.iinfo(np.int64).min


def _leaves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors and the start of each leaf in it, by median splits of the widest component."""
    order, starts, waiting = [], [0], [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        spread = np.ptp(vectors[rows], axis=0) if len(rows) > LEAF_VECTORS and vectors.shape[1] else np.zeros(1)
        if len(rows) <= LEAF_VECTORS or not spread.any():
            order.append(rows)
            starts.append(starts[-1] + len(rows))
            continue
        half = len(rows) // 2
        parted = rows[np.argpartition(vectors[rows, spread.argmax()], half)]
        waiting += [parted[half:], parted[:half]]
    return np.concatenate(order), np.array(starts)


def _build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    width, shard = key
    ids, vectors = rows["vec_id"].to_numpy(np.int64), np.stack(rows["v"].to_numpy()).astype(np.int64).reshape(len(rows), width)
    order, starts = _leaves(vectors)
    ids, vectors = ids[order], vectors[order]
    low, high = (np.array([f(vectors[a:b], axis=0) for a, b in zip(starts, starts[1:], strict=False)]) for f in (np.min, np.max))
    return pd.DataFrame([(width, shard, *(x.astype(np.int64).tobytes() for x in (ids, vectors, starts, low, high)))], columns=[c.split()[0] for c in _TREE.split(", ")])


class _Tree:
    def __init__(self, width: int, ids: bytes, vectors: bytes, leaves: bytes, low: bytes, high: bytes):
        self.ids, self.leaves = np.frombuffer(ids, np.int64), np.frombuffer(leaves, np.int64)
        self.vectors, self.low, self.high = (np.frombuffer(x, np.int64).reshape(-1, width) if width else np.zeros((n, 0), np.int64)
                                             for x, n in ((vectors, len(self.ids)), (low, len(self.leaves) - 1), (high, len(self.leaves) - 1)))

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's k best others that score at least ``least``; ``_NONE`` where there are fewer."""
        largest = max(1, queries.shape[1]) * max(1, int(np.abs(queries).max(initial=0))) * max(1, int(np.abs(self.vectors).max(initial=0)))
        kind = np.float64 if largest < 2**53 else np.int64  # both are exact; the first is faster
        q, vectors = queries.astype(kind), self.vectors.astype(kind)
        bounds = np.maximum(q, 0) @ self.high.T.astype(kind) + np.minimum(q, 0) @ self.low.T.astype(kind)
        visits = np.argsort(-bounds, axis=1, kind="stable")
        best_ids, best = np.full((len(q), k), np.iinfo(np.int64).max), np.full((len(q), k), _NONE)
        going = np.arange(len(q))
        for turn in range(bounds.shape[1]):
            leaf = visits[going, turn]
            open_ = bounds[going, leaf].astype(np.int64) >= np.maximum(best[going, -1], least[going])
            going, leaf = going[open_], leaf[open_]
            if not len(going):
                break
            for one in np.unique(leaf):
                at, inside = going[leaf == one], slice(self.leaves[one], self.leaves[one + 1])
                scores = (q[at] @ vectors[inside].T).astype(np.int64)
                theirs = np.broadcast_to(self.ids[inside], scores.shape)
                scores = np.where((theirs == ids[at, None]) | (scores < least[at, None]), _NONE, scores)
                scores, theirs = np.concatenate([best[at], scores], 1), np.concatenate([best_ids[at], theirs], 1)
                first = np.lexsort((theirs, np.where(scores == _NONE, np.iinfo(np.int64).max, -scores)), axis=-1)[:, :k]
                best[at], best_ids[at] = np.take_along_axis(scores, first, 1), np.take_along_axis(theirs, first, 1)
        return best_ids, best


def _hits(queries: np.ndarray, found: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    real = scores != _NONE
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(queries, scores.shape[1])[real.ravel()]), pa.array(found[real]), pa.array(scores[real])], ["query_id", "vec_id", "score"])


def _trees(batch: pa.RecordBatch) -> Iterator[tuple[dict, _Tree]]:
    for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
        yield row, _Tree(*(row[c] for c in ("width", "ids", "vectors", "leaves", "low", "high")))


def top_inner_products(embeddings: DataFrame, work_dir: str, every: int = 100, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best others for each row of ``embeddings(vec_id, embedding)`` whose id is divisible by ``every``.

    ``work_dir`` is a new folder shared by all machines.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    vectors = usable.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("v")).dropDuplicates(["vec_id"])
    shards = 1 + embeddings.count() // SHARD_VECTORS
    keyed = vectors.withColumns({"width": F.size("v"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")})
    keyed.groupBy("width", "shard").applyInPandas(_build, _TREE).write.parquet(f"{work_dir}/trees")
    trees = spark.read.schema(_TREE).parquet(f"{work_dir}/trees")

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with what its own shard gives: a list of hits and the k-th score."""
        for batch in batches:
            for row, tree in _trees(batch):
                own = np.flatnonzero(tree.ids % every == 0)
                ids, scores = tree.search(tree.ids[own], tree.vectors[own], np.full(len(own), _NONE), k)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(own), row["width"], np.int32)), pa.array(np.full(len(own), row["shard"], np.int32)), pa.array(tree.ids[own]),
                    pa.array([v.tobytes() for v in tree.vectors[own]], pa.binary()), pa.array(scores[:, -1]), pa.array(list(ids), pa.list_(pa.int64())),
                    pa.array(list(scores), pa.list_(pa.int64()))], ["width", "home", "query_id", "v", "least", "ids", "scores"])

    trees.mapInArrow(at_home, "width int, home int, query_id long, v binary, least long, ids array<long>, scores array<long>").write.parquet(f"{work_dir}/home")
    home = spark.read.parquet(f"{work_dir}/home")
    blocks = 1 + home.count() // BLOCK_QUERIES
    each_shard, each_block = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int")
    asked = (home.groupBy("width", block.alias("block")).agg(F.collect_list(F.struct("query_id", "home", "least", "v")).alias("queries"))
             .withColumn("shard", each_shard))
    tasks = trees.withColumn("block", each_block).join(asked, ["width", "shard", "block"])

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, tree in _trees(batch):
                if visiting := [q for q in row["queries"] if q["home"] != row["shard"]]:
                    ids, least = (np.array([q[c] for q in visiting], np.int64) for c in ("query_id", "least"))
                    v = np.frombuffer(b"".join(q["v"] for q in visiting), np.int64).reshape(len(visiting), row["width"])
                    yield _hits(ids, *tree.search(ids, v, least, k))

    near = home.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("x")).select("query_id", F.col("x.ids").alias("vec_id"), F.col("x.scores").alias("score")).where(F.col("score") != _NONE)
    every_hit = near.unionByName(tasks.mapInArrow(elsewhere, _HITS))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every_hit.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
