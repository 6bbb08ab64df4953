"""Upkeep of stored facts: each job against the table that a plain load would give, also after a stop in mid-run."""

from __future__ import annotations

import datetime as dt

import pytest
from citystar.streaming import loads
from tests.test_streaming import ARRIVALS, DAYS, fresh, land, rows, world



def table(wh, name="fact_immigration"):
    return sorted(map(str, wh.read(name).collect()))


def stop_after(monkeypatch, step):
    """Let the next mark of ``step`` be the last thing that happens."""
    mark = loads.LoadState.mark

    def stopping(self, label, name):
        mark(self, label, name)
        if name == step:
            monkeypatch.setattr(loads.LoadState, "mark", mark)
            raise RuntimeError("stopped")

    monkeypatch.setattr(loads.LoadState, "mark", stopping)


@pytest.mark.parametrize("step", ["written", "decided", "stored"])
def test_a_load_stopped_at_any_step_stores_each_fact_once(spark, world, tmp_path, monkeypatch, step):
    wh, progress = fresh(spark, world, str(tmp_path))
    landing = str(tmp_path / "landing")
    land(spark, landing, "immigration_records", ARRIVALS, DAYS)
    write = loads.LoadState.write_staged
    if step == "written":
        def stopping(self, *args):
            write(self, *args)
            raise RuntimeError("stopped")
        monkeypatch.setattr(loads.LoadState, "write_staged", stopping)
    else:
        stop_after(monkeypatch, step)
    with pytest.raises(Exception, match="stopped"):
        loads.catch_up(wh, landing, progress, loads.IMMIGRATION)
    monkeypatch.setattr(loads.LoadState, "write_staged", write)
    for _ in range(2):
        loads.catch_up(wh, landing, progress, loads.IMMIGRATION)
        assert rows(wh.read("fact_immigration"), "original_id") == [(1,), (2,), (2,), (3,), (4,), (7,)]
