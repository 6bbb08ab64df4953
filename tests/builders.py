"""Builds small raw tables with the declared schemas; unnamed columns are NULL."""

from __future__ import annotations

from citystar.sources import schemas


def raw_frame(spark, table: str, rows: list[dict]):
    schema = schemas.RAW[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def write_raw(spark, root: str, tables: dict[str, list[dict]]) -> str:
    """Write every raw table (empty when not given) as ``<root>/<name>.parquet``."""
    for name in schemas.RAW:
        raw_frame(spark, name, tables.get(name, [])).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
