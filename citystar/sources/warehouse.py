"""Layout of the stored warehouse, and its sinks and readers.

All nine tables live under one output root. Dimensions and snapshot facts are replaced whole;
the temperature and immigration facts accumulate by appending. Readers always apply the declared
schema, so partition columns come back in their declared position and type (``city_id`` stays a
``bigint``) and a table stored empty still reads with its columns.

Stored partitions are changed in three steps: their new rows are written aside in full, a mark says that they are
complete, and then they take the partitions' place. A stop during the last step is made good by doing it
again, which the next change of the table does first. This assumes one writer for each table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from citystar.sources import schemas
from citystar.sources.journal import Journal


@dataclass(frozen=True)
class TableSpec:
    name: str
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    #: Whether partitions hold a few rows each, so that a write takes as long as they are many.
    small_partitions: bool = False


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec("dimension_cities", "common_dimension/dimension_cities.parquet",
                  schemas.DIMENSION_CITIES, ("state_code",)),
        TableSpec("fact_races", "races/fact_races.parquet", schemas.FACT_RACES, ("city_id",), small_partitions=True),
        TableSpec("port_code", "immigration/port_code.parquet", schemas.PORT_DIMENSION),
        TableSpec("dimension_countries", "immigration/dimension_countries.parquet",
                  schemas.COUNTRY_CODES),
        TableSpec("visa_type", "immigration/visa_type.parquet", schemas.VISA_TYPES),
        TableSpec("transportation_mode", "immigration/transportation_mode.parquet",
                  schemas.TRANSPORT_MODES),
        TableSpec("fact_airports", "airports/fact_airports.parquet", schemas.FACT_AIRPORTS,
                  ("city_id",), small_partitions=True),
        TableSpec("fact_temperature", "temperature/fact_temperature.parquet",
                  schemas.FACT_TEMPERATURE, ("city_id",)),
        TableSpec("fact_immigration", "immigration/fact_immigration.parquet",
                  schemas.FACT_IMMIGRATION, ("port_city_id", "record_year", "record_month")),
    ]
}


#: Also stored: the versions of the city dimension. Not part of the star schema that loads and reports go through.
SPECS = TABLES | {"city_history": TableSpec("city_history", "common_dimension/city_history.parquet", schemas.CITY_HISTORY, ("state_code",))}


def _writer(df: DataFrame, partition_by: tuple[str, ...], dealt: bool = False, small_partitions: bool = False):
    """Begin a write; ``dealt`` says that the rows of a partition lie together already, in few tasks."""
    if partition_by and small_partitions and not dealt:
        # Adaptive execution deals by bytes, so a single task would write thousands of folders one after another.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df, dealt = df.repartition(tasks, *partition_by), True
    if partition_by and dealt:
        return df.write.partitionBy(*partition_by).option("compression", "zstd")
    if partition_by:
        # Rebalance on the partition columns so each output folder gets few, well-sized files;
        # adaptive execution splits a hot partition value across several tasks instead of one.
        return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).option("compression", "zstd")
    return df.write


class Warehouse:
    """One stored warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{SPECS[name].path}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """Read a stored table with its declared column order and types."""
        spec = SPECS[name]
        return self.spark.read.schema(spec.schema).parquet(self.path(name)).select(*spec.schema.names)

    def stored_types(self, name: str) -> dict[str, str]:
        """Column types as all files of the table hold them; a table stored without rows has its declared ones."""
        spec = SPECS[name]
        try:
            found = self.spark.read.option("mergeSchema", "true").parquet(self.path(name)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            found = spec.schema
        return {field.name: field.dataType.simpleString() for field in found}

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a stored table, or an empty one with its schema when it was never written."""
        try:  # without asking first whether it exists, as that would list all its folders once more
            return self.read(name)
        except AnalysisException:
            return self.spark.createDataFrame([], SPECS[name].schema)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table (every partition) with ``df``."""
        spec = SPECS[name]
        (_writer(df.select(*spec.schema.names), spec.partition_by, small_partitions=spec.small_partitions)
         .mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name)))

    def side_path(self, relative: str) -> str:
        """Path of a side table (reports, rejects) stored under the warehouse root."""
        return f"{self.root}/{relative}"

    def replace_side(self, relative: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a side table and return it read back."""
        path = self.side_path(relative)
        _writer(df, tuple(partition_by or ())).mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def append(self, name: str, df: DataFrame, dealt: bool = False) -> None:
        """Append ``df`` under the table's partitioning; earlier rows stay untouched. ``dealt``: its partitions lie together already."""
        spec = SPECS[name]
        self.settle(name)
        _writer(df.select(*spec.schema.names), spec.partition_by, dealt, spec.small_partitions).mode("append").parquet(self.path(name))

    # ---- changing stored partitions --------------------------------------------------------------

    def _journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/_changes/{name}")

    def _change(self, name: str, label: str) -> str:
        return f"{self.root}/_changes/{name}/{label}"

    def prepare(self, name: str, label: str, rows: DataFrame, partitions: DataFrame | None = None) -> None:
        """Write aside the ``rows`` that partitions shall hold; any of ``partitions`` (their values) without rows shall be empty."""
        spec = SPECS[name]
        _writer(rows.select(*spec.schema.names), spec.partition_by).mode("overwrite").parquet(f"{self._change(name, label)}/rows")
        if partitions is not None:
            filled = self.prepared(name, label).select(*[F.col(c).alias(f"_{c}") for c in spec.partition_by]).distinct()
            same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in spec.partition_by])
            emptied = partitions.select(*spec.partition_by).distinct().join(filled, same, "left_anti")
            emptied.write.mode("overwrite").parquet(f"{self._change(name, label)}/emptied")

    def prepared(self, name: str, label: str) -> DataFrame:
        """The rows that ``prepare`` wrote aside."""
        spec = SPECS[name]
        return self.spark.read.schema(spec.schema).parquet(f"{self._change(name, label)}/rows").select(*spec.schema.names)

    def was_prepared(self, name: str, label: str) -> bool:
        try:
            self.prepared(name, label)
            return True
        except AnalysisException:
            return False

    def put(self, name: str, label: str, spread: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Let prepared rows take the place of their partitions; doing it again changes nothing.

        ``spread`` deals the rows to tasks, each of which writes one file for a partition; by default they stay as ``prepare`` dealt them.
        """
        spec = SPECS[name]
        rows = self.prepared(name, label)
        (_writer(spread(rows) if spread else rows, spec.partition_by, dealt=True).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))
        try:
            emptied = self.spark.read.parquet(f"{self._change(name, label)}/emptied").collect()
        except AnalysisException:
            return
        # A partition without rows can't be part of the write above. Their number is that of partitions, not of rows.
        nothing = self.spark.createDataFrame([], StructType([f for f in spec.schema if f.name not in spec.partition_by]))
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda values: nothing.write.mode("overwrite").parquet(self.partition_path(name, values)), emptied))

    def partition_path(self, name: str, values) -> str:
        folders = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if values[c] is None else quote(str(values[c]), safe=' ')}" for c in SPECS[name].partition_by]
        return "/".join([self.path(name), *folders])

    def rewrite(self, name: str, rows: DataFrame, partitions: DataFrame | None = None,
                spread: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Replace the partitions that ``rows`` belong to, and others of ``partitions`` by nothing, safely against stops."""
        self.settle(name)
        label = uuid.uuid4().hex[:12]
        self.prepare(name, label, rows, partitions)
        self._journal(name).mark(label, "ready")
        self.put(name, label, spread)
        self._journal(name).mark(label, "done")

    def settle(self, name: str) -> None:
        """Finish a change of the table that was stopped."""
        journal = self._journal(name)
        for label in journal.between("ready", "done"):
            self.put(name, label)
            journal.mark(label, "done")
