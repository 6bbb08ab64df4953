"""Numeric decoding: decimal text, truncating integer casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and exponent; surrounding ASCII spaces allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal(col: Column) -> Column:
    """Read text as a double, or NULL when it is not a plain decimal number."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def truncated(col: Column, kind: str = "int") -> Column:
    """Truncate toward zero into ``int`` or ``bigint``; NULL, NaN and out-of-range give NULL."""
    return col.try_cast(kind)
