"""Readers for the raw inputs.

Raw tables are read with their declared schemas, so a column that is missing or renamed upstream
fails loudly instead of shifting data. CSV sources bind their declared columns by position after
the header row, as the landed CSV files do; Parquet sources bind by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citystar.sources import schemas


#: How the source writes CSV: a header, doubled quotes, line breaks within quotes. The value for NULL can't occur in a file, so that
#: an empty field is NULL while a quoted empty one is empty text.
CSV_OPTIONS = {"header": "true", "enforceSchema": "true", "multiLine": "true", "escape": '"', "nullValue": "\0"}


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read a headed CSV file, binding the declared columns by position; bad cells become NULL."""
    return spark.read.csv(path, schema=schema, sep=sep, header=True, mode="PERMISSIVE")


def read_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV file whose header names the columns; every column is a string."""
    return spark.read.csv(path, sep=sep, header=True)


def read_parquet_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


class RawInputs:
    """The raw input tables of one landing root: one ``<name>.parquet`` per table.

    Every accessor returns a lazy DataFrame; Catalyst prunes columns and pushes filters into
    the Parquet scans of whatever query uses them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_parquet_typed(self.spark, f"{self.root}/{name}.parquet", schemas.RAW[name])

    def demographics(self) -> DataFrame:
        return self.table("demographics")

    def temperature_readings(self) -> DataFrame:
        return self.table("temperature_readings")

    def airport_codes(self) -> DataFrame:
        return self.table("airport_codes")

    def port_codes(self) -> DataFrame:
        return self.table("port_codes")

    def country_codes(self) -> DataFrame:
        return self.table("country_codes")

    def visa_types(self) -> DataFrame:
        return self.table("visa_types")

    def transport_modes(self) -> DataFrame:
        return self.table("transport_modes")

    def state_codes(self) -> DataFrame:
        return self.table("state_codes")

    def city_corrections(self) -> DataFrame:
        return self.table("city_corrections")

    def immigration_records(self) -> DataFrame:
        return self.table("immigration_records")
