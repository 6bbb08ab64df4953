"""Best-fit packing of documents into training sequences by minimum bin slack.

Only the number of pieces of each length matters for the plan, and there are at most ``capacity``
lengths. So Spark counts the lengths, the plan is made from those counts, and the pieces then look up
their places. For each sequence the plan takes the longest piece left and fills the rest with the
combination that leaves the least slack, found by subset sums held as bits of one integer. A
combination is used again for as long as the counts last, which gives the same plan as one sequence
at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystar.llm.tokens import text_encoder
from citystar.llm.words import slices

#: Pieces of one length are numbered in groups of about this many.
NUMBERED_TOGETHER = 50_000


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many of each length fill ``room`` as far as possible; longer pieces are preferred."""
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        for _ in range(min(int(counts[length]), room // length)):
            more = reached | (reached << length) & mask
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def packing_plan(lengths: Mapping[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces, as runs of equally filled sequences.

    The pieces of a length that are numbered ``first`` to ``first + copies * runs - 1`` go to ``runs``
    sequences from ``sequence`` on, ``copies`` in each from ``offset`` on.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    used, sequence, rows = np.zeros_like(counts), 0, []
    while (left := np.flatnonzero(counts)).size:
        longest = int(left[-1])
        counts[longest] -= 1
        combination = fullest(counts, capacity - longest)
        counts[longest] += 1
        combination[longest] = combination.get(longest, 0) + 1
        runs, offset = min(int(counts[length]) // k for length, k in combination.items()), 0
        for length, k in sorted(combination.items(), reverse=True):
            rows.append((length, int(used[length]), k, runs, sequence, offset))
            used[length] += k * runs
            counts[length] -= k * runs
            offset += k * length
        sequence += runs
    return pd.DataFrame(rows, columns=["length", "first", "copies", "runs", "sequence", "offset"], dtype="int64")


def _place(frames: Iterator[pd.DataFrame], plan: pd.DataFrame) -> Iterator[pd.DataFrame]:
    plan = plan.sort_values(["length", "first"], ignore_index=True)
    bounds = {length: (rows.index[0], rows.index[-1] + 1) for length, rows in plan.groupby("length")}
    first = plan["first"].to_numpy()
    for frame in frames:
        run = np.zeros(len(frame), np.int64)
        number = frame.pop("__number").to_numpy()
        for length, at in frame.groupby("length").indices.items():
            low, high = bounds[length]
            run[at] = low + np.searchsorted(first[low:high], number[at], "right") - 1
        chosen = plan.iloc[run]
        copy, place = np.divmod(number - chosen["first"].to_numpy(), chosen["runs"].to_numpy())
        yield frame.assign(sequence_id=chosen["sequence"].to_numpy() + place, offset=chosen["offset"].to_numpy() + copy * frame["length"].to_numpy())


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Give every row of ``pieces`` with a ``length`` of 1 to ``capacity`` a ``sequence_id`` and an ``offset``.

    Rows of other lengths (null, too) get no place and are left out. ``order`` names columns that tell
    the rows apart; it is enough for equal rows to be equal in all columns. Read ``pieces`` from a
    written table: it is used several times.
    """
    pieces = pieces.where(F.col("length").between(1, capacity)).withColumn("length", F.col("length").cast("long"))
    groups = 1 + pieces.count() // NUMBERED_TOGETHER
    keyed = pieces.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = keyed.groupBy("length", "__part").agg(F.count("*").alias("n"))
    lengths = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(lengths, capacity)
    earlier = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "__part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__part").orderBy(*order)
    numbered = (keyed.withColumn("__row", F.row_number().over(within)).join(starts, ["length", "__part"])
                .withColumn("__number", F.col("__before") + F.col("__row") - 1).drop("__before", "__row", "__part"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "__number")
    return numbered.mapInPandas(lambda frames: _place(frames, plan), f"{schema}, sequence_id long, offset long")


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    for batch in slices(batches, most_bytes=2 << 20):
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
            ids += end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start:start + 4 * capacity]
                rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                                         ["doc_id", "piece", "start", "length", "ids_crc32"])


def pack_documents(docs: DataFrame, work_dir: str, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack every text of ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    A document is its tokens and ``end_id``; only longer ones are cut. Returns a row for each piece:
    ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, which says where the piece lies in
    its document and in its sequence. Null texts count as empty and hold the end id alone; repeated rows
    are packed each; an empty table gives no rows. ``work_dir`` is a new folder shared by all machines.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(lambda batches: _pieces(batches, tokenizer, end_id, capacity), schema).write.parquet(work_dir))
    pieces = docs.sparkSession.read.schema(schema).parquet(work_dir)
    return pack(pieces, capacity, ["doc_id", "piece", "ids_crc32"]).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
