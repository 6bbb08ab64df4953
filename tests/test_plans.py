"""Physical plans stay in the JVM and never gather a whole table into one task."""

from __future__ import annotations

import re

import pytest

from citystar.plans import audits, immigration, jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_arrivals_by_port_city_mode", "assign_city_ids", "load_temperature_facts",
                                  "immigration_rejects", "city_profile", "airport_nearest_city",
                                  "top_ports_by_arrivals", "decode_immigration_fields"])
def test_no_python_and_no_cartesian(spark, test_data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{test_data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_ids_number_rows_inside_buckets(spark, test_data_dir):
    text = plan(jobs.assign_city_ids(spark, f"{test_data_dir}/sf0.001"))
    # The running count is a window partitioned by bucket, over checkpointed bucketed keys.
    assert re.search(r"windowspecdefinition\(_bucket#\d+, ", text)
    assert "ExistingRDD" in text


def test_raw_scans_are_pruned_and_filtered(spark, test_data_dir):
    df = jobs.airports_by_state_and_type(spark, f"{test_data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,US)]" in text


def test_records_are_not_shuffled_to_find_their_rejects(spark, scratch):
    """The pairs of ports and states that name a city are few, whatever the product of both tables' sizes."""
    n = 400
    tables = {
        "ports": spark.range(n).selectExpr("'P' || id AS port_id", "'Town ' || id AS port_name", "'NY' AS region_code"),
        "cities": spark.range(n).selectExpr("id AS city_id", "'Town ' || (id * 2) AS city", "'NY' AS state_code"),
        "modes": spark.range(1).selectExpr("CAST(1 AS int) AS mode_id", "'Air' AS mode"),
        "visas": spark.range(1).selectExpr("CAST(1 AS int) AS visa_id", "'Business' AS visa_type"),
        "decoded": spark.range(n).selectExpr("CAST(1 AS int) AS mode_id", "CAST(1 AS int) AS visa_id", "'P' || id AS port_id", "'NY' AS address_state"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}")
    read = {name: spark.read.parquet(f"{scratch}/{name}") for name in tables}
    resolved = immigration.resolve_arrivals(read["decoded"], read["modes"], read["visas"], read["ports"], read["cities"])
    assert "SortMergeJoin" not in resolved._jdf.queryExecution().executedPlan().toString()
    assert {(r.reason, r["count"]) for r in resolved.groupBy("reason").count().collect()} == {(None, n // 2), ("no_city", n // 2)}


def test_landed_rows_are_told_apart_without_grouping_whole_rows(spark):
    landed = [("x", None, 1.0, "2016/7/4/f"), (None, "x", 1.0, "2016/7/4/f"), ("x", None, 1.0, "2016/7/4/f"), (None, None, None, "odd")]
    volumes = audits.folder_volumes({"made_up": spark.createDataFrame(landed, "a string, b string, c double, batch_path string")})
    assert {(r["batch_path"], r["n_rows"], r["n_distinct"]) for r in volumes.collect()} == {("2016/7/4/f", 3, 2), ("odd", 1, 1)}
    keys = re.findall(r"Aggregate \[(.*?)\]", volumes._jdf.queryExecution().optimizedPlan().toString())
    assert keys and all("c#" not in k for k in keys)
