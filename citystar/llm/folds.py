"""A fixed split of documents into training and held-out rows, and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by the CRC-32 of the id as text (null: false)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows with ``doc_id``, the same ones each time, spread evenly over the ids."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
