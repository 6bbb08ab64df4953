"""Running-position ids: ties share the highest position; independent of partitioning."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citystar.operators import assign_positions, extend_positions


def sort_key(k):
    """NULLs first, then binary (code point) order."""
    return (k is not None, k)


def brute_force(keys):
    return [sum(1 for other in keys if sort_key(other) <= sort_key(k)) for k in keys]


def positions(spark, keys, buckets=None, partitions=3):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(partitions)
    rows = assign_positions(df, ["k"], "id", buckets=buckets).collect()
    return sorted((r.k is not None, r.k, r.id) for r in rows)


def expected(keys):
    return sorted((k is not None, k, i) for k, i in zip(keys, brute_force(keys)))


def test_ties_share_the_highest_position(spark):
    assert positions(spark, [None, "a", "b", "b", "c"]) == expected([None, "a", "b", "b", "c"])
    assert sorted(i for *_, i in positions(spark, [None, "a", "b", "b", "c"])) == [1, 2, 4, 4, 5]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["a", "B", "b", "é", "a ", ""])), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=7), st.integers(min_value=1, max_value=5))
def test_ids_do_not_depend_on_partitioning(spark, keys, buckets, partitions):
    assert positions(spark, keys, buckets, partitions) == expected(keys)


def test_hot_key_spreads_over_buckets(spark):
    keys = ["hot"] * 300 + [f"k{i:03d}" for i in range(200)]
    random.Random(7).shuffle(keys)
    assert positions(spark, keys, buckets=6, partitions=5) == expected(keys)


def test_extended_ids_keep_old_ones(spark):
    old = spark.createDataFrame([("a", 1), ("c", 3), ("c", 3)], "k string, id bigint")
    new_rows = spark.createDataFrame([(k,) for k in ["a", "b", "c", "d", "d", None]], "k string")
    got = sorted((r.k is not None, r.k, r.id) for r in extend_positions(old, new_rows, ["k"], "id").collect())
    assert got == [(False, None, 4), (True, "a", 1), (True, "b", 5), (True, "c", 3), (True, "d", 7), (True, "d", 7)]


@pytest.mark.parametrize("buckets", [1, 4])
def test_composite_keys(spark, buckets):
    rows = [("S", "x"), ("S", None), (None, "x"), ("R", "y"), ("S", "x")]
    df = spark.createDataFrame(rows, "state string, city string")
    got = sorted((r.state or "", r.city or "", r.id) for r in
                 assign_positions(df, ["state", "city"], "id", buckets=buckets).collect())
    assert got == [("", "x", 1), ("R", "y", 2), ("S", "", 3), ("S", "x", 5), ("S", "x", 5)]
