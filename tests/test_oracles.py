"""Every query with a DuckDB statement of its result must agree with it on the shared tables."""

from __future__ import annotations

import pytest

from citystar.plans import jobs
from citystar.plans.expected_sql import EXPECTED_SQL
from tests.compare import compare, data_dir


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_sql(spark, name):
    folder = data_dir("sf0.01")
    assert compare(getattr(jobs, name)(spark, folder), EXPECTED_SQL[name], folder) == []


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_sql_on_dirty_rows(spark, test_data_dir, name):
    folder = f"{test_data_dir}/odd"
    assert compare(getattr(jobs, name)(spark, folder), EXPECTED_SQL[name], folder) == []
