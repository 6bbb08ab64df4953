"""Stages of a document pipeline: each takes a session, the documents and the folder of tables.

All but the last return the columns that the documents came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystar.llm import language, personal_data
from citystar.llm.mixing import mixture
from citystar.llm.packing import pack_documents
from citystar.llm.shingle_join import similar_documents
from citystar.llm.tokens import tokenizer_file
from citystar.session import new_work_dir


def _with_verdict(docs: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept_ids(doc_id)``; a null id counts as one."""
    kept = kept_ids.select(F.col("doc_id").alias("__kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept_id")), "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter; ``lang`` becomes the predicted language where it was null and there are labelled texts to learn from."""
    model = language.train(docs, tokenizer_file("piece_bpe_32k.model"))
    return language.with_language(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = similar_documents(docs, new_work_dir(spark, "stage-duplicates"))
    return _with_verdict(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card and phone numbers by their kind."""
    chain = personal_data.train(personal_data.labelled_words(docs))
    return personal_data.find(docs, chain, replace=True)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixture(docs, new_work_dir(spark, "stage-mixing"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of all documents in sequences of at most 2048."""
    return pack_documents(docs, new_work_dir(spark, "stage-packing"), tokenizer_file("word_bpe_49k.json"), end_id=0)
