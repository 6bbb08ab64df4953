"""Text helpers built from Spark string expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls \t \n \v \f \r, NEL, and every separator (\p{Z}).
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind; inner spaces and case stay."""
    return F.regexp_replace(col, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def piece(col: Column, separator: str, index: int) -> Column:
    """The ``index``-th (from 0) piece of ``col`` split at a literal one-character separator.

    A missing piece is NULL, unlike ``split_part``, which gives an empty string.
    """
    return F.get(F.split(col, re.escape(separator)), index)
