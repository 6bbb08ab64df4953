"""Daily checks that add up, and the source's own files, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from citystar.streaming import checks, loads
from tests.builders import raw_frame
from tests.test_streaming import ARRIVALS, DAYS, fresh, path, world

WANTED = [  # facts, facts without an id, repeated ids after each day
    (DAYS[0], 3, 0, 1), (DAYS[1], 4, 0, 1), (DAYS[2], 6, 0, 2), (DAYS[3], 8, 1, 2)]


@pytest.mark.parametrize("runs", [[DAYS], [DAYS[:1], DAYS[1:3], DAYS[3:]]])
def test_daily_checks_are_those_of_the_whole_table(spark, world, tmp_path, runs):
    wh, progress = fresh(spark, world, str(tmp_path))
    state = loads.LoadState(spark, progress, loads.IMMIGRATION)
    for k, days in enumerate(runs):
        batch = raw_frame(spark, "immigration_records", [r for r in ARRIVALS if any(r["batch_path"] == path(d) for d in days)])
        for _ in range(2):
            checks.append_checked(wh, state, batch, f"run-{k}")
    got = {(r.folder_date, r.check): (r.observed, r.passed) for r in checks.daily_results(state).collect()}
    assert got == {(day, check): (n, passed) for day, facts, nulls, repeated in WANTED for check, n, passed in (
        ("not_empty", facts, True), ("not_null:record_id", nulls, nulls == 0), ("unique:record_id", repeated, repeated == 0))}
    assert wh.read("fact_immigration").count() == 8
    with pytest.raises(ValueError, match="checked already"):
        checks.append_checked(wh, state, raw_frame(spark, "immigration_records", ARRIVALS[:1]), "again")
