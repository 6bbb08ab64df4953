"""Each quality check has a passing and a failing case; a failed gate raises with the report."""

from __future__ import annotations

import pytest

from citystar.operators import (
    QualityError,
    check_not_empty,
    check_not_null,
    check_overlap,
    check_unique,
    gate,
)


def observed(report):
    (row,) = report.collect()
    return row.observed, row.passed


def test_not_empty(spark):
    assert observed(check_not_empty(spark.range(3), "t")) == (3, True)
    assert observed(check_not_empty(spark.range(0), "t")) == (0, False)


def test_not_null(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "city_id bigint")
    assert observed(check_not_null(df, "city_id", "t")) == (2, False)
    assert observed(check_not_null(df.where("city_id is not null"), "city_id", "t")) == (0, True)


def test_unique_counts_repeated_keys_not_surplus_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 4)], "k string, v int")
    assert observed(check_unique(df, ["k"], "t")) == (2, False)
    assert observed(check_unique(df, ["v"], "t")) == (1, False)
    assert observed(check_unique(df.where("k = 'b'"), ["k"], "t")) == (0, True)


def test_overlap_counts_each_batch_row_once(spark):
    batch = spark.createDataFrame([("d1",), ("d1",), ("d2",), (None,)], "d string")
    stored = spark.createDataFrame([("d1",), ("d1",), (None,)], "d string")
    assert observed(check_overlap(batch, stored, ["d"], "c", "t")) == (2, True)
    assert observed(check_overlap(batch.limit(0), stored, ["d"], "c", "t")) == (0, False)


def test_gate_raises_with_report(spark):
    with pytest.raises(QualityError) as failure:
        gate(check_not_empty(spark.range(0), "empty_table"))
    assert failure.value.rows[0]["table_name"] == "empty_table"
    assert gate(check_not_empty(spark.range(1), "t"))[0]["passed"]
