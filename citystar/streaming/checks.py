"""Quality checks after every appended day, from results that add up.

Each load keeps the totals of its checks and the record ids that it stored. A later day is checked with those: of the earlier
days only the ids of the record months that it touches are read, never their facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystar.functions import folder_date
from citystar.sources import Warehouse
from citystar.streaming.loads import LoadState, settle

TOTALS = "folder_date date, n_facts bigint, n_null bigint, n_repeated bigint, batch string"
IDS = "record_id string, n bigint, batch string, key_month date"


def append_checked(wh: Warehouse, state: LoadState, batch: DataFrame, label: str) -> None:
    """Append all facts of a batch of landed folders and check the table as it is after each of them.

    Facts are stored as they are, re-delivered ones again. Folders must come in the order of their dates, in one batch or
    several; a batch with a folder that isn't later than all checked ones raises ``ValueError``. The same label again does nothing.
    """
    settle(wh, state)
    if state.marked(label, "stored"):
        return
    landed = batch.withColumns({"folder_date": folder_date(F.col("batch_path")), "source_file": F.lit(None).cast("string")}).where(F.col("folder_date").isNotNull())
    folders = landed.select("folder_date").distinct()
    last, earliest = totals(state).orderBy(F.desc("folder_date")).first(), folders.agg(F.min("folder_date")).first()[0]
    if last and earliest and earliest <= last["folder_date"]:
        raise ValueError(f"folders up to {last['folder_date']} are checked already")
    facts = state.load.facts(landed.drop("folder_date"), wh).withColumn("folder_date", folder_date(F.col("batch_path")))
    state.write_staged(label, facts.select(*state.looked_up_schema.names))
    staged = state.written("staged", label, state.staged_schema)

    keyed = staged.where(F.col("record_id").isNotNull())
    by_folder = keyed.groupBy("record_id", "key_month", "folder_date").agg(F.count(F.lit(1)).alias("n"))
    first, latest = keyed.agg(F.min("key_month"), F.max("key_month")).first()
    known = _ids(state).where(F.col("key_month").between(F.lit(first), F.lit(latest))).groupBy("record_id").agg(F.sum("n").alias("known"))
    # An id is repeated from the folder on that brings its second fact.
    places = F.array_sort(F.collect_list(F.struct("folder_date", "n")))
    seen = by_folder.groupBy("record_id").agg(places.alias("at")).join(known, "record_id", "left").withColumn("known", F.coalesce("known", F.lit(0)))
    second = F.when(F.col("known") == 1, F.get("at", F.lit(0))["folder_date"]).when(F.get("at", F.lit(0))["n"] > 1, F.get("at", F.lit(0))["folder_date"]).otherwise(F.get("at", F.lit(1))["folder_date"])
    repeated = seen.where("known < 2").select(second.alias("folder_date")).where("folder_date IS NOT NULL").groupBy("folder_date").agg(F.count(F.lit(1)).alias("repeated"))
    per_folder = staged.groupBy("folder_date").agg(F.count(F.lit(1)).alias("facts"), F.count_if(F.col("record_id").isNull()).alias("nulls"))
    so_far = Window.orderBy("folder_date")  # one row for each folder
    base = last.asDict() if last else {}
    running = lambda column, total: (F.sum(F.coalesce(column, F.lit(0))).over(so_far) + base.get(total, 0)).cast("long").alias(total)
    (folders.join(per_folder, "folder_date", "left").join(repeated, "folder_date", "left")
     .select("folder_date", running("facts", "n_facts"), running("nulls", "n_null"), running("repeated", "n_repeated"))
     .write.mode("overwrite").parquet(state.path("totals", label)))
    (by_folder.groupBy("record_id", "key_month").agg(F.sum("n").alias("n")).hint("rebalance", "key_month")
     .write.mode("overwrite").partitionBy("key_month").parquet(state.path("ids", label)))
    state.mark(label, "decided")
    wh.append(state.load.table, staged.select(*state.fact_schema.names))
    state.mark(label, "stored")


def _ids(state: LoadState) -> DataFrame:
    return state.read_decided("ids", IDS)


def totals(state: LoadState) -> DataFrame:
    """For each checked folder, the whole table's facts, facts without a record id and repeated record ids as of then."""
    return state.read_decided("totals", TOTALS)


def daily_results(state: LoadState) -> DataFrame:
    """``(folder_date, table_name, check, observed, passed)``: three checks of the whole table after each folder."""
    n = F.col("n_null")
    # NULL is an id like any other: it is repeated if two facts have none.
    checks = [("not_empty", F.col("n_facts"), F.col("n_facts") > 0), ("not_null:record_id", n, n == 0),
              ("unique:record_id", F.col("n_repeated") + (n > 1).cast("long"), F.col("n_repeated") + (n > 1).cast("long") == 0)]
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("check"), observed.alias("observed"), passed.alias("passed")) for name, observed, passed in checks]))
    return totals(state).select("folder_date", F.lit(state.load.table).alias("table_name"), rows.alias("row")).select("folder_date", "table_name", "row.*")
