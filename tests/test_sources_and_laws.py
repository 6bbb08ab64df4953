"""Sources and sinks round-trip with declared types; laws of corrections and rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from citystar.operators import apply_corrections
from citystar.plans.context import Inputs
from citystar.sources import TABLES, Warehouse, read_csv_header, read_csv_typed, schemas
from tests.compare import data_dir


def test_typed_csv_binds_by_position_and_nulls_bad_cells(spark, scratch):
    path = f"{scratch}/readings.csv"
    with open(path, "w") as out:
        # Made-up rows; the header names differ from the declared ones on purpose.
        out.write("dt;AverageTemperature;Uncertainty;City;Country;Latitude;Longitude;Path\n")
        out.write("2013-08-01;21.5;0.5;Aurora;United States;39.38N;104.05W;2016/7/4/x.csv\n")
        out.write("not-a-date;warm;;Reno;United States;39.50N;119.77W;2016/7/4/x.csv\n")
    rows = read_csv_typed(spark, path, schemas.TEMPERATURE_READINGS, sep=";").collect()
    assert rows[0].record_date == dt.date(2013, 8, 1) and rows[0].average_temp == 21.5
    assert rows[1].record_date is None and rows[1].average_temp is None and rows[1].city == "Reno"


def test_header_csv_reads_strings(spark, scratch):
    path = f"{scratch}/ports.csv"
    with open(path, "w") as out:
        out.write('port_id,port\nAUR,"AURORA, CO"\n')
    assert [tuple(r) for r in read_csv_header(spark, path).collect()] == [("AUR", "AURORA, CO")]


def test_every_table_round_trips_even_when_empty(spark, scratch):
    wh = Warehouse(spark, scratch)
    for name, spec in TABLES.items():
        wh.replace(name, spark.createDataFrame([], spec.schema))
        back = wh.read(name)
        assert back.schema == spec.schema and back.count() == 0


def test_partition_columns_keep_position_and_type(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [("r1", 7, dt.date(2013, 8, 1), 1.5, 0.1), ("r2", 3_000_000_000, dt.date(2013, 9, 1), None, None)]
    wh.append("fact_temperature", spark.createDataFrame(rows, schemas.FACT_TEMPERATURE))
    wh.append("fact_temperature", spark.createDataFrame(rows[:1], schemas.FACT_TEMPERATURE))
    back = wh.read("fact_temperature")
    assert back.schema == schemas.FACT_TEMPERATURE
    assert sorted((r.record_id, r.city_id) for r in back.collect()) == [
        ("r1", 7), ("r1", 7), ("r2", 3_000_000_000)]


def test_corrections_are_idempotent(spark):
    folder = data_dir("sf0.01")
    inputs = Inputs(spark, folder)
    fixes = inputs.raw.city_corrections()
    once = apply_corrections(inputs.enriched_cities, fixes, ["city", "state"], ["latitude", "longitude"])
    twice = apply_corrections(once, fixes, ["city", "state"], ["latitude", "longitude"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_raw_rows_are_loaded_or_rejected(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    resolved = inputs.resolved_arrivals
    assert resolved.count() == inputs.raw.immigration_records().count()
    kept = resolved.where(F.col("reason").isNull()).count()
    assert kept + resolved.where(F.col("reason").isNotNull()).count() == resolved.count()
    assert inputs.arrival_facts.count() >= kept


def test_only_keys_delivered_again_are_joined_to_the_facts(spark):
    from citystar.operators import first_landing

    rows = [("a", "2016-07-01"), ("a", "2016-07-01"), ("a", "2016-07-02"), ("b", "2016-07-03"), (None, "2016-07-02"), ("c", None)]
    facts = spark.createDataFrame(rows, "record_id string, day string").selectExpr("record_id", "CAST(day AS DATE) AS folder_date")
    kept = first_landing(facts)
    assert sorted(str((r.record_id, str(r.folder_date))) for r in kept.collect()) == sorted(
        str(r) for r in [("a", "2016-07-01"), ("a", "2016-07-01"), ("b", "2016-07-03"), (None, "2016-07-02")])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_many_small_partitions_are_written_by_several_tasks(spark, scratch):
    import glob
    import os

    wh = Warehouse(spark, scratch)
    rows = spark.range(40).selectExpr("id AS city_id", "'White' AS race")
    schema = TABLES["fact_races"].schema
    wh.replace("fact_races", rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]))
    files = glob.glob(f"{wh.path('fact_races')}/*/*.parquet")
    assert len(files) == 40 and len({os.path.basename(file)[:10] for file in files}) > 1
    assert wh.read("fact_races").count() == 40


def test_tables_are_listed_only_when_needed(spark, scratch, monkeypatch):
    from citystar.plans import build

    wh, listed, read = Warehouse(spark, scratch), [], Warehouse.read
    monkeypatch.setattr(Warehouse, "read", lambda self, name: listed.append(name) or read(self, name))
    monkeypatch.setattr(Warehouse, "exists", lambda self, name: listed.append(name))
    assert wh.read_or_empty("visa_type").count() == 0
    build.store_table(wh, "visa_type", spark.createDataFrame([(1, "Business")], TABLES["visa_type"].schema), may_be_empty=True)
    assert listed == ["visa_type"]
    assert wh.read_or_empty("visa_type").count() == 1 and len(listed) == 2
