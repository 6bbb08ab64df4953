"""Mixing sources to target weights by balanced sampling with the cube method.

A source's target is a multiple of its size. The whole part of that multiple takes every document so
often; the fraction is the chance of one more time. The cube method turns these chances into choices
while it keeps each source's expected words and documents: three undecided documents at a time move
along the direction that changes neither total, until one of them reaches 0 or 1. That needs three
documents of a source in memory, so each task streams its share of all sources. What the tasks leave
open, two documents for each source and task, is streamed again for each source, and the last two are
set so that the words come nearest to the target. Long documents go first. One that is far longer than those after
it can't be balanced by them while the number of documents stays; it is decided by its chance, and the
shorter ones' chances make up for the words.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents that a task decides on, about.
DECIDED_TOGETHER = 10_000
#: Times the length of a document from which another is too long to be balanced by it.
FAR_LONGER = 3
_EVEN = 1e-9
UNIT = "doc_id long, source string, size long, weight long, chance double"


def word_count(text: F.Column) -> F.Column:
    """Number of runs without white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), most: int = 2) -> DataFrame:
    """Words to take from each source: ``(source, source_size, target)`` from ``sizes(source, size)``.

    Sources in code point order, null last, get ``weights`` in turn and split ``share`` times all words by
    weight. None gets more than ``most`` times its size; the others split what is over.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    caps = (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
            .withColumn("cap", most * F.col("source_size").cast("double")).withColumn("level", F.col("cap") / F.col("weight")))
    rising = Window.orderBy("level", F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(1))
    lower, higher = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(every) * share
    full = caps.withColumn("total", total).withColumn(
        "full", F.coalesce(F.sum("cap").over(lower), F.lit(0.0)) + F.sum("weight").over(higher) * F.col("level") <= F.col("total"))
    spare = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("cap")).otherwise(spare * F.col("weight") / open_weight)
    return full.select("source", "source_size", target.alias("target"))


def _move(units: list[list], rng: random.Random) -> None:
    """Move the chances (last items) of two or three units until one is 0 or 1; words and, for three, documents stay."""
    a, b = units[0][-2], units[1][-2]
    if len(units) == 3:
        c = units[2][-2]
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
    else:
        way = (1, -1)
    up = min((1 - u[-1] if w > 0 else u[-1]) / abs(w) for u, w in zip(units, way, strict=True) if w)
    down = min((u[-1] if w > 0 else 1 - u[-1]) / abs(w) for u, w in zip(units, way, strict=True) if w)
    step = up if rng.random() * (up + down) < down else -down
    for u, w in zip(units, way, strict=True):
        u[-1] += step * w
        if u[-1] < _EVEN or u[-1] > 1 - _EVEN:
            u[-1] = float(round(u[-1]))


def _draw(unit: list, rng: random.Random) -> float:
    """Decide one unit by its chance; returns the words then missing."""
    chance, unit[-1] = unit[-1], float(rng.random() < unit[-1])
    return (chance - unit[-1]) * unit[-2]


def _land(units: list[list], missing: float) -> None:
    """Set the last one or two units so that the words come nearest to what was expected."""
    expected = missing + sum(u[-1] * u[-2] for u in units)
    choices = range(1 << len(units))
    best = min(choices, key=lambda c: (abs(expected - sum(u[-2] for k, u in enumerate(units) if c >> k & 1)), c))
    for k, u in enumerate(units):
        u[-1] = float(best >> k & 1)


def _decide(batches: Iterator[pa.RecordBatch], last: bool, seed: int) -> Iterator[pa.RecordBatch]:
    """Stream units (doc_id, source, size, weight, chance); chances of 0 and 1 are decided."""
    waiting: dict[str | None, list[list]] = defaultdict(list)
    missing: dict[str | None, float] = defaultdict(float)
    rng, schema = random.Random(seed), None
    for batch in batches:
        schema, done = batch.schema, []
        for unit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if unit[-1] in (0.0, 1.0):
                done.append(unit)
                continue
            unit, held, source = list(unit), waiting[unit[1]], unit[1]
            if not unit[-2]:
                _draw(unit, rng)
                done.append(unit)
                continue
            for long in [u for u in held if u[-2] > FAR_LONGER * unit[-2]]:
                missing[source] += _draw(long, rng)
                held.remove(long)
                done.append(long)
            if missing[source]:
                chance = unit[-1]
                unit[-1] = min(max(chance + missing[source] / unit[-2], chance / 2), (1 + chance) / 2)
                missing[source] -= (unit[-1] - chance) * unit[-2]
            held.append(unit)
            if len(held) == 3:
                _move(held, rng)
                done += [u for u in held if u[-1] in (0.0, 1.0)]
                held[:] = [u for u in held if u[-1] not in (0.0, 1.0)]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
    if last:
        for source, held in waiting.items():
            _land(held, missing[source])
    if rest := [u for held in waiting.values() for u in held]:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rest, strict=True), schema, strict=True)], schema=schema)


def mix(sizes: DataFrame, work_dir: str, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), most: int = 2, seed: int = 0) -> DataFrame:
    """How often to take each document: ``(doc_id, source, size, source_size, target, times)``.

    ``sizes(doc_id, source, size)`` should be a written table, as it is read several times. Rows that are
    equal in all three columns are taken equally often and give one row. The result depends on the rows and ``seed``
    alone, not on how they are spread. Null sources form a source of their own; an empty table gives no
    rows. ``work_dir`` is a new folder shared by all machines.
    """
    spark = sizes.sparkSession
    targets = source_targets(sizes, share, weights, most)
    rows = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = (rows.join(F.broadcast(targets.withColumnRenamed("source", "its_source")), F.col("source").eqNullSafe(F.col("its_source")))
              .withColumn("ratio", ratio).withColumn("whole", F.floor(F.col("ratio") + _EVEN)))
    chance = F.greatest(F.lit(0.0), F.col("ratio") - F.col("whole"))
    units = joined.select("doc_id", "source", "size", (F.col("size") * F.col("n")).alias("weight"), F.when(chance < _EVEN, 0.0).otherwise(chance).alias("chance"))
    key, parts = F.xxhash64("doc_id", "source", "size", F.lit(seed)), 1 + sizes.count() // DECIDED_TOGETHER
    spread = units.withColumn("key", key).repartition(parts, "key").sortWithinPartitions(F.desc("weight"), "key", "doc_id").drop("key")
    first, second = f"{work_dir}/first", f"{work_dir}/second"
    spread.mapInArrow(lambda batches: _decide(batches, False, seed), UNIT).write.parquet(first)
    tried = spark.read.schema(UNIT).parquet(first)
    open_ = ~F.col("chance").isin(0.0, 1.0)
    rest = tried.where(open_).withColumn("key", key).repartition("source").sortWithinPartitions(F.desc("weight"), "key", "doc_id").drop("key")
    rest.mapInArrow(lambda batches: _decide(batches, True, seed + 1), UNIT).write.parquet(second)
    decided = tried.where(~open_).unionByName(spark.read.schema(UNIT).parquet(second))
    return (decided.join(F.broadcast(targets.withColumnRenamed("source", "its_source")), F.col("source").eqNullSafe(F.col("its_source")))
            .withColumn("times", (F.floor(ratio + _EVEN) + F.col("chance")).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "times"))


def write_sizes(docs: DataFrame, path: str) -> DataFrame:
    """Write and read back ``(doc_id, source, size)`` with each text's number of words."""
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")).write.parquet(path)
    return docs.sparkSession.read.schema("doc_id long, source string, size long").parquet(path)


def mixture(docs: DataFrame, work_dir: str) -> DataFrame:
    """The mixed documents themselves, each as often as ``mix`` takes it, with the columns of ``docs``."""
    times = mix(write_sizes(docs, f"{work_dir}/sizes"), f"{work_dir}/mix").where("times > 0").select(
        F.col("doc_id").alias("__its_id"), F.col("source").alias("__its_source"), F.col("size").alias("__its_size"), F.col("times").alias("__its_times"))
    same = (F.col("doc_id").eqNullSafe(F.col("__its_id")) & F.col("source").eqNullSafe(F.col("__its_source")) & (word_count(F.col("text")) == F.col("__its_size")))
    return docs.join(times, same).withColumn("__its_copy", F.explode(F.sequence(F.lit(1), "__its_times"))).select(*docs.columns)
