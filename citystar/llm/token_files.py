"""Token files: a document collection as entropy-coded token ids in ascending document order.

The files are Parquet with one row for each segment of about four million ids (see ``rans``): the
documents in it with their lengths, the frequency table that its blocks share, and the coded blocks.
Segments decode independently, on any number of machines.

Null texts count as empty; a document always ends with the end id. Documents with a null id come
first, repeated ids stay next to each other, and columns other than the id and the text are ignored.
An empty table gives files without segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystar.llm import rans
from citystar.llm.tokens import text_encoder
from citystar.llm.words import slices

SEGMENT_TOKENS = 1 << 22
SCHEMA = ("shard int, segment int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, symbols binary, "
          "frequencies binary, states binary, block_words array<long>, block_crc32 array<long>, stream binary")


def _segments(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    shard, number, first = TaskContext.get().partitionId(), 0, 0
    doc_ids: list[int | None] = []
    parts: list[bytes] = []
    held = 0

    def coded() -> pa.RecordBatch:
        s = rans.encode(np.frombuffer(b"".join(parts), "<u4"))
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "segment": pa.array([number], pa.int32()), "first_token": [first], "n_tokens": [s.n_tokens],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "doc_tokens": pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
            "symbols": [s.symbols], "frequencies": [s.frequencies], "states": [s.states],
            "block_words": pa.array([s.block_words], pa.list_(pa.int64())), "block_crc32": pa.array([s.block_crc32], pa.list_(pa.int64())), "stream": [s.stream]})

    for batch in slices(batches, most_bytes=2 << 20):
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
            doc_ids.append(doc_id)
            parts.append(ids + end)
            held += len(ids) // 4 + 1
            if held >= SEGMENT_TOKENS:
                yield coded()
                number, first, held = number + 1, first + held, 0
                doc_ids.clear()
                parts.clear()
    if parts:
        yield coded()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs(doc_id, text)`` and write token files at ``path``.

    ``tokenizer`` is a tokenizer file that every executor can read at that path.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _segments(batches, tokenizer, end_id), SCHEMA).write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch], as_digest: bool) -> Iterator[pa.RecordBatch]:
    names = ("n_tokens", "symbols", "frequencies", "states", "block_words", "block_crc32", "stream")
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            ids = rans.decode(rans.Segment(*(row.column(n)[0].as_py() for n in names)))
            doc_ids, lengths = row.column("doc_ids")[0].values, row.column("doc_tokens")[0].values.to_numpy()
            ends = np.cumsum(lengths)
            raw = memoryview(ids.tobytes())
            spans = [(4 * int(e - n), 4 * int(e)) for e, n in zip(ends, lengths, strict=True)]
            data = {"shard": pa.array(np.full(len(ends), row.column("shard")[0].as_py(), np.int32)), "doc_id": doc_ids,
                    "in_shard": pa.array(row.column("first_token")[0].as_py() + ends - lengths), "n_tokens": pa.array(lengths)}
            if as_digest:
                yield pa.RecordBatch.from_pydict(data | {"ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in spans], pa.int64())})
            else:
                for low in range(0, len(spans), 500):
                    part = {n: v.slice(low, 500) for n, v in data.items()}
                    yield pa.RecordBatch.from_pydict(part | {"token_ids": pa.array([np.frombuffer(raw[a:b], "<u4").astype(np.int32) for a, b in spans[low:low + 500]], pa.list_(pa.int32()))})


def read_token_files(spark: SparkSession, path: str, as_digest: bool = False) -> DataFrame:
    """Decode token files to ``(doc_id, start, n_tokens, token_ids)``.

    ``start`` counts the ids of all documents before. With ``as_digest`` the last column is
    ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"), F.min(F.element_at("doc_ids", 1)).alias("from_id"))
    before = Window.orderBy(F.col("from_id").asc_nulls_first(), "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))
    last = "ids_crc32 long" if as_digest else "token_ids array<int>"
    docs = files.mapInArrow(lambda b: _documents(b, as_digest), f"shard int, doc_id long, in_shard long, n_tokens long, {last}")
    return docs.join(F.broadcast(starts), "shard").select("doc_id", (F.col("shard_start") + F.col("in_shard")).alias("start"), "n_tokens", last.split()[0])
