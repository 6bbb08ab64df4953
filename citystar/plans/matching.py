"""Suggestions for names that match no city because of case, spaces, accents or misspelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystar.functions import strip_white_space


def _segment(length: Column, k: int, parts: int) -> tuple[Column, Column]:
    """Start and length of the ``k``-th of ``parts`` nearly equal segments of a name of that length."""
    start = F.floor(length * k / parts).cast("int")
    return start, F.floor(length * (k + 1) / parts).cast("int") - start


def _own_segments(name: Column, parts: int) -> Column:
    length = F.length(name)
    keys = []
    for k in range(parts):
        start, size = _segment(length, k, parts)
        keys.append(F.struct(length.alias("length"), F.lit(k).alias("k"), F.substring(name, start + 1, size).alias("part")))
    return F.array(*keys)


def _possible_segments(name: Column, edits: int) -> Column:
    """Every segment that a name within ``edits`` of this one may share with it, by that name's length."""
    parts, length = edits + 1, F.length(name)
    keys = []
    for longer in range(-edits, edits + 1):
        other = length + longer
        for k in range(parts):
            start, size = _segment(other, k, parts)
            for shift in range(-edits, edits + 1):
                at = start + shift
                fits = (other >= 0) & (at >= 0) & (at + size <= length)
                keys.append(F.when(fits, F.struct(other.alias("length"), F.lit(k).alias("k"), F.substring(name, at + 1, size).alias("part"))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def nearest_cities(names: DataFrame, cities: DataFrame, edits: int = 2) -> DataFrame:
    """The city with the fewest edits for each row of ``names(source, name, state_code)``, if at most ``edits`` are needed.

    Names are compared within a state, in upper case and without outer white space; an edit inserts, deletes or replaces one
    character. Of ``edits + 1`` segments of a name, that many edits leave one whole, so only names that share a segment at about
    the same place are compared. Ties go to the smaller ``city_id``; NULL matches nothing.
    """
    plain = lambda c: strip_white_space(F.upper(c))
    wanted = names.select("source", "name", "state_code").distinct().withColumns({"_state": F.upper("state_code"), "_name": plain("name")})
    known = cities.select("city_id", "city", F.upper("state_code").alias("_state"), plain("city").alias("_city")).distinct()
    asked = wanted.withColumn("_key", F.explode(_possible_segments(F.col("_name"), edits)))
    offered = known.withColumn("_key", F.explode(_own_segments(F.col("_city"), edits + 1)))
    distance = F.levenshtein("_name", "_city", edits)  # -1 beyond the limit
    pairs = asked.join(offered, ["_state", "_key"]).withColumn("n_edits", distance).where(F.col("n_edits") >= 0)
    best = pairs.groupBy("source", "name", "state_code").agg(F.min(F.struct("n_edits", "city_id", "city")).alias("best"))
    return best.select("source", "name", "state_code", "best.city_id", "best.city", "best.n_edits")
