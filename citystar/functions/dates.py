"""Date decoders: compact text dates, day offsets and landing folder dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the arrival and departure day counts.
DAY_COUNT_EPOCH = "1960-01-01"


def compact_date(col: Column, fmt: str) -> Column:
    """Parse exactly eight digits with ``fmt`` (``yyyyMMdd`` or ``MMddyyyy``) into a real date.

    Short, padded, impossible or non-numeric text gives NULL.
    """
    return F.when(col.rlike("^[0-9]{8}$"), F.try_to_date(col, fmt))


def day_offset_date(days: Column, epoch: str = DAY_COUNT_EPOCH) -> Column:
    """``epoch`` plus a day count, truncated toward zero; NULL or NaN gives NULL."""
    return F.date_add(F.lit(epoch).cast("date"), days.try_cast("int"))


def folder_date(batch_path: Column) -> Column:
    """Date of a landing path ``year/month/day/<file>``, parts read as unpadded integers.

    A path whose first three parts are not all integers forming a real date has no folder date.
    """
    # Spark runs array functions apart from the loop that it generates for a query. With all of this in that loop, those that
    # decode and look up arrivals are too long for the JVM to compile and take twice as long.
    whole = lambda part: F.when(part.rlike("^[0-9]+$"), part.try_cast("int"))
    parts = F.transform(F.slice(F.split(batch_path, "/"), 1, 3), whole)
    year, month, day = [F.get(parts, F.lit(i)) for i in range(3)]
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def iso_weekday(date: Column) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return F.weekday(date) + 1
