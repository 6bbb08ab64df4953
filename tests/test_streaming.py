"""Incremental loads over small hand-landed day folders.

Rows are made up for the test. Laws checked: a second run adds nothing; one run equals a split
into several runs; a re-delivered record adds nothing; rerunning a day stores nothing new.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from citystar.plans.context import Inputs
from citystar.plans import build
from citystar.sources import Warehouse
from citystar.streaming import loads
from tests.builders import raw_frame, write_raw

DAYS = [dt.date(2016, 7, d) for d in (1, 2, 3, 4)]


def path(day, name="immigration_data.parquet"):
    return f"{day.year}/{day.month}/{day.day}/{name}"


def arrival(cicid, day, file_day=None, port="AUR", addr="CO", arr=20636.0, dep=None, adm=5.5e10 + 1,
            dtaddto="07302016"):
    file_day = file_day or day
    return {"cicid": cicid, "dtadfile": file_day.strftime("%Y%m%d"), "i94port": port, "i94addr": addr,
            "i94mode": 1.0, "i94visa": 1.0, "admnum": adm, "visatype": "B2", "arrdate": arr, "depdate": dep,
            "dtaddto": dtaddto, "batch_path": path(day)}


ARRIVALS = [
    arrival(1.0, DAYS[0]), arrival(2.0, DAYS[0], adm=7.0), arrival(2.0, DAYS[0], adm=7.0),  # exact repeat
    arrival(3.0, DAYS[1], arr=20640.0), arrival(1.0, DAYS[2], file_day=DAYS[0]),  # re-delivery of 1
    arrival(4.0, DAYS[2], adm=7.0, arr=20650.0), arrival(5.0, DAYS[3], port="XXX"),
    {**arrival(6.0, DAYS[3]), "dtadfile": None},  # no record key
    arrival(7.0, DAYS[3], dep=20600.0, dtaddto="D/S"),
]

READINGS = [
    {"record_date": dt.date(2013, 8, 1), "average_temp": 20.0, "city": "Aurora", "country": "United States",
     "latitude": "39.38N", "longitude": "104.05W", "batch_path": path(d, "t.csv")}
    for d in (DAYS[0], DAYS[1], DAYS[1])
] + [{"record_date": dt.date(2013, 9, 1), "average_temp": None, "city": "Aurora", "country": "United States",
      "latitude": "39.38N", "longitude": "104.05W", "batch_path": path(DAYS[2], "t.csv")}]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    write_raw(spark, root, {
        "demographics": [{"city": "Aurora", "state": "Colorado", "state_code": "CO", "race": "White"}],
        "temperature_readings": READINGS,
        "port_codes": [{"port_id": "AUR", "port": "AURORA, CO"}, {"port_id": "XXX", "port": "UNKNOWN"}],
        "transport_modes": [{"mode_id": 1, "mode": "Air"}],
        "visa_types": [{"visa_id": 1, "visa_type": "Business"}],
        "immigration_records": ARRIVALS,
    })
    return root


def land(spark, root, table, rows, days):
    df = raw_frame(spark, table, [r for r in rows if any(r["batch_path"].startswith(path(d, "")) for d in days)])
    parts = F.split("batch_path", "/")
    (df.withColumns({"year": parts[0].cast("int"), "month": parts[1].cast("int"), "day": parts[2].cast("int")})
     .write.mode("append").partitionBy("year", "month", "day").parquet(root))


def fresh(spark, world, base):
    inputs = Inputs(spark, world)
    wh = Warehouse(spark, f"{base}/warehouse")
    build.store_city_dimension(wh, inputs.city_dimension)
    build.store_table(wh, "port_code", inputs.ports)
    build.store_table(wh, "visa_type", inputs.raw.visa_types())
    build.store_table(wh, "transportation_mode", inputs.raw.transport_modes())
    return wh, f"{base}/progress"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_catch_up_equals_the_batch_definition(spark, world, tmp_path):
    wh, progress = fresh(spark, world, str(tmp_path))
    landing = str(tmp_path / "landing")
    land(spark, landing, "immigration_records", ARRIVALS, DAYS)
    stored = loads.catch_up(wh, landing, progress, loads.IMMIGRATION)
    expected = Inputs(spark, world).stored_arrivals
    assert rows(stored, "original_id", "record_date") == rows(expected, "original_id", "record_date")
    assert rows(stored, "original_id") == [(1,), (2,), (2,), (3,), (4,), (7,)]
    rejected = loads.LoadState(spark, progress, loads.IMMIGRATION).rejected()
    assert rows(rejected, "original_id") == [(6,)]
    again = loads.catch_up(wh, landing, progress, loads.IMMIGRATION)
    assert again.count() == 6


def test_split_runs_equal_one_run(spark, world, tmp_path):
    wh, progress = fresh(spark, world, str(tmp_path))
    landing = str(tmp_path / "landing")
    for days in ([DAYS[0]], [DAYS[1], DAYS[2]], [DAYS[3]]):
        land(spark, landing, "immigration_records", ARRIVALS, days)
        loads.catch_up(wh, landing, progress, loads.IMMIGRATION)
    assert rows(wh.read("fact_immigration"), "original_id") == [(1,), (2,), (2,), (3,), (4,), (7,)]


def test_temperature_catch_up_and_day_replay(spark, world, tmp_path):
    wh, progress = fresh(spark, world, str(tmp_path))
    landing = str(tmp_path / "landing")
    land(spark, landing, "temperature_readings", READINGS, DAYS[:2])
    loads.catch_up(wh, landing, progress, loads.TEMPERATURE)
    # Day 1 stored the August reading; day 2 re-delivered it twice and adds nothing.
    assert wh.read("fact_temperature").count() == 1
    land(spark, landing, "temperature_readings", READINGS, [DAYS[2]])
    loads.load_new_day(wh, landing, progress, loads.TEMPERATURE, DAYS[2])
    loads.load_new_day(wh, landing, progress, loads.TEMPERATURE, DAYS[2])
    assert wh.read("fact_temperature").count() == 2


def test_plain_day_load_appends_twice(spark, world, tmp_path):
    wh, _ = fresh(spark, world, str(tmp_path))
    landing = str(tmp_path / "landing")
    land(spark, landing, "immigration_records", ARRIVALS, DAYS)
    loads.load_day(wh, landing, loads.IMMIGRATION, DAYS[0])
    loads.load_day(wh, landing, loads.IMMIGRATION, DAYS[0])
    assert wh.read("fact_immigration").count() == 6


def test_gated_day_reports_both_checks(spark, world, tmp_path):
    wh, progress = fresh(spark, world, str(tmp_path))
    temps, arrivals = str(tmp_path / "t"), str(tmp_path / "i")
    land(spark, temps, "temperature_readings", READINGS, DAYS)
    land(spark, arrivals, "immigration_records", ARRIVALS, DAYS)
    report = loads.gated_day(wh, temps, arrivals, progress, DAYS[0])
    assert [(r[1], r[4]) for r in report] == [("temperature_date_overlap", True), ("immigration_key_overlap", True)]


def test_history_reads_only_the_batch_months(spark, world, tmp_path):
    wh, progress = fresh(spark, world, str(tmp_path))
    landing = str(tmp_path / "landing")
    land(spark, landing, "immigration_records", ARRIVALS, DAYS)
    loads.catch_up(wh, landing, progress, loads.IMMIGRATION)
    state = loads.LoadState(spark, progress, loads.IMMIGRATION)
    june, july = dt.date(2016, 6, 1), dt.date(2016, 7, 1)
    assert state.history(june, june).count() == 0
    assert state.history(july, july).count() == 6
    plan = state.history(july, july)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "key_month" in plan


def test_a_day_of_repeats_adds_nothing_and_later_days_load(spark, world, tmp_path):
    wh, progress = fresh(spark, world, str(tmp_path))
    landing = str(tmp_path / "landing")
    again = {**ARRIVALS[0], "batch_path": path(DAYS[1])}
    for rows_of_day, day in (([ARRIVALS[0]], DAYS[0]), ([again], DAYS[1]), ([ARRIVALS[5]], DAYS[2])):
        land(spark, landing, "immigration_records", rows_of_day, [day])
        loads.catch_up(wh, landing, progress, loads.IMMIGRATION)
    assert rows(wh.read("fact_immigration"), "original_id") == [(1,), (4,)]


def test_order_and_number_of_files_do_not_matter(spark, world, tmp_path):
    first, again = ARRIVALS[1], {**ARRIVALS[1], "batch_path": path(DAYS[1])}
    for name, landings in {"later folder first": [([again], DAYS[1]), ([first], DAYS[0]), ([first], DAYS[0])],
                           "at once": [([first, first, again], None)]}.items():
        base = tmp_path / name.replace(" ", "-")
        wh, progress = fresh(spark, world, str(base))
        for k, (landed, day) in enumerate(landings):
            land(spark, str(base / "landing"), "immigration_records", landed, [day] if day else DAYS)
            if name == "at once" or k == len(landings) - 1:
                loads.catch_up(wh, str(base / "landing"), progress, loads.IMMIGRATION)
        assert rows(wh.read("fact_immigration"), "original_id") == [(2,), (2,)]


def test_plain_day_folders_and_csv_readings(spark, world, tmp_path):
    """Files as a source lands them: no path column, unpadded folders, readings as text."""
    wh, progress = fresh(spark, world, str(tmp_path))
    day = tmp_path / "landing" / "2016" / "7" / "1"
    raw_frame(spark, "immigration_records", ARRIVALS[:3]).drop("batch_path").coalesce(1).write.parquet(str(tmp_path / "file"))
    day.mkdir(parents=True)
    next((tmp_path / "file").glob("*.parquet")).rename(day / "immigration_data.parquet")
    (day / "readings.csv").write_text("dt;AverageTemperature;Uncertainty;City;Country;Latitude;Longitude\n"
                                      "2013-08-01;20.0;0.3;Aurora;United States;39.38N;104.05W\n")
    landing = str(tmp_path / "landing")
    loads.load_day(wh, landing, loads.TEMPERATURE, DAYS[0], file_format="csv")
    assert rows(wh.read("fact_temperature"), "record_date") == [(dt.date(2013, 8, 1),)]
    loads.catch_up(wh, landing, progress, loads.IMMIGRATION)
    assert rows(wh.read("fact_immigration"), "original_id") == [(1,), (2,), (2,)]
    (tmp_path / "elsewhere" / "x").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        loads.load_day(wh, str(tmp_path / "elsewhere"), loads.IMMIGRATION, DAYS[0])


def test_stored_ids_are_found_without_shuffling_the_facts(spark):
    day, later = dt.date(2016, 7, 1), dt.date(2016, 7, 2)
    schema = "record_id string, folder_date date, source_file string"
    history = spark.createDataFrame([("a", day, "f"), ("a", day, "f"), ("b", day, "f"), ("c", day, None), (None, day, "f"), ("z", day, "f")], schema)
    facts = spark.createDataFrame([("a", later, "g"), ("b", day, "g"), ("b", day, "f"), ("c", day, None), (None, later, "g"), ("d", later, "g"), ("d", later, "g")], schema)
    kept = loads.not_stored(facts, facts, history, once=False)
    assert sorted(map(str, kept.collect())) == sorted(map(str, [r for r in facts.collect() if (r[0], r[2]) not in {("a", "g"), ("b", "f")}]))
    assert sorted(r[0] or "" for r in loads.not_stored(facts, facts, history, once=True).collect()) == ["", "d", "d"]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_record_ids_are_derived_instead_of_kept_with_decisions(spark, world, scratch):
    import glob

    import pyarrow.parquet as pq

    wh, progress = fresh(spark, world, scratch)
    state = loads.LoadState(spark, progress, loads.IMMIGRATION)
    loads.store_batch(wh, state, Inputs(spark, world).raw.immigration_records(), "all")
    kept = [file for part in ("facts", "staged") for file in glob.glob(f"{state.root}/{part}/**/*.parquet", recursive=True)]
    assert kept and all("record_id" not in pq.read_schema(file).names for file in kept)
    ids = lambda df: sorted(row["record_id"] for row in df.select("record_id").collect())
    assert ids(state.staged()) == ids(wh.read("fact_immigration")) != []
