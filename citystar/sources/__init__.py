"""Declared schemas, raw readers and the stored warehouse layout."""

from citystar.sources.raw import RawInputs, read_csv_header, read_csv_typed, read_parquet_typed
from citystar.sources.warehouse import TABLES, Warehouse

__all__ = ["RawInputs", "Warehouse", "TABLES", "read_csv_typed", "read_csv_header", "read_parquet_typed"]
