"""Hash keys for fact rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' text, joined with no separator.

    Dates render as ``yyyy-MM-dd`` and integers as decimal digits. Any NULL part gives a NULL key
    (``concat``, unlike ``concat_ws``, does not skip NULLs).
    """
    return F.md5(F.concat(*[p.cast("string") for p in parts]))


def packed_key(key: Column) -> Column:
    """An ``md5_key`` in half the bytes, to be shuffled."""
    return F.unhex(key)
