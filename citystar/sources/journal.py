"""Marks of finished steps, so that work over many files can be continued after a stop."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

MARK = "label string, step string"


def readable(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet file of a finished write."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


class Journal:
    """Marks kept under ``root``; each is a single file, so it is there whole or not at all."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.marks_root = f"{root}/marks"

    def mark(self, label: str, step: str) -> None:
        row = self.spark.createDataFrame([(label, step)], MARK).coalesce(1)
        row.write.mode("overwrite").parquet(f"{self.marks_root}/{step}/{label}")

    def marked(self, label: str, step: str) -> bool:
        return readable(self.spark, f"{self.marks_root}/{step}/{label}")

    def labels(self, step: str) -> list[str]:
        """Labels that have finished ``step``, one for each run so far."""
        try:
            marks = self.spark.read.schema(MARK).parquet(f"{self.marks_root}/{step}/*")
        except AnalysisException:
            return []
        return sorted(row["label"] for row in marks.select("label").collect())

    def between(self, begun: str, finished: str) -> list[str]:
        """Labels that have finished the first step but not the second: none, or the one that a stop left."""
        started = self.labels(begun)
        return sorted(set(started) - set(self.labels(finished))) if started else []
