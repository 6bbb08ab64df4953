"""Prepare a document collection for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns what it keeps: texts in a known
language, one text of each group of near copies, texts without personal data, sources mixed to target
weights, and at last the places of all texts in packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystar.llm import stages
from citystar.session import new_work_dir

STAGES = [
    ("language", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("personal_data", stages.mask_personal_data),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, work_dir = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
