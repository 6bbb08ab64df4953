"""Code-list dimensions: entry ports, countries, visa categories and transport modes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.functions import port_name, port_region


def port_dimension(ports: DataFrame) -> DataFrame:
    """Split each port label ``NAME, REGION[, ...]`` into a stripped name and region code."""
    return ports.select("port_id", port_name(F.col("port")).alias("port_name"),
                        port_region(F.col("port")).alias("region_code"))


def typed_copy(df: DataFrame, columns: list[str]) -> DataFrame:
    """A code list as stored: every row kept, values unchanged."""
    return df.select(*columns)
