"""Token counts of whole texts through a cache keyed by content and tokenizer digests.

A count is looked up by the SHA-256 of the normalised text and the SHA-256 of the tokenizer file, so
a copied text is encoded once and a later run encodes only texts that it hasn't met. New counts are
appended to the cache table.

Null texts count as empty, which has 0 tokens. Repeated rows each get their row; an empty table gives
no rows and adds nothing; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.llm.words import slices

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


@functools.cache
def tokenizer_digest(path: str) -> str:
    """The version of a tokenizer: the SHA-256 of its file."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


@functools.cache
def _counter(path: str):
    """A function from texts to token counts, for a file of the tokenizers or the sentencepiece library."""
    if path.endswith(".json"):
        from citystar.llm.tokens import text_encoder

        return lambda texts: [len(ids) // 4 for ids in text_encoder(path).encode(texts)]
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]


def normalised(text: F.Column, tokenizer: str) -> F.Column:
    """The text as the tokenizer sees it: null is empty, and sentencepiece reads U+2581 as a space."""
    text = F.coalesce(text, F.lit(""))
    return F.replace(text, F.lit("▁"), F.lit(" ")) if tokenizer.endswith(".model") else text


def _counts(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    count = _counter(tokenizer)
    for batch in slices(batches):
        yield pa.RecordBatch.from_pydict({"digest": batch.column("digest"), "n_tokens": pa.array(count(batch.column("text").to_pylist()), pa.int64())})


def count_tokens(docs: DataFrame, cache: str, tokenizer: str) -> DataFrame:
    """Count the tokens of every text of ``docs(doc_id, text)`` with a tokenizer file.

    ``cache`` is the folder of the cache table, shared by all machines; it may not exist yet. Returns
    ``(doc_id, n_bytes, n_tokens)``. Counts are without begin, end or other added tokens.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    seen = normalised(F.col("text"), tokenizer)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.unhex(F.sha2(seen, 256)).alias("digest"))

    def stored() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)

    missing = keyed.groupBy("digest").agg(F.first("text").alias("text")).join(stored().select("digest"), "digest", "left_anti")
    (missing.mapInArrow(lambda batches: _counts(batches, tokenizer), "digest binary, n_tokens long")
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache))
    counts = stored().groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    return keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
