"""Replay-safe fact loads: one day at a time, or every landed day not loaded yet.

A fact is stored unless its record id was already stored from another landing folder, or from the same
file; facts sharing a record id inside one folder are all stored. Each load step ("batch") goes
through four finished writes under the load's progress folder:

1. the batch's facts, looked up once, and the landed records that give none;
2. the decision: the facts to store, with their folder date and file. All marked decisions together are the
   history of stored record ids;
3. a mark that the decision is complete, then the append to the fact table;
4. a mark that the append is complete.

A commit over many partition folders can stop half-way. So a decision without its mark counts for nothing and is made
again, and an append without its mark is finished by adding exactly the rows that are missing, by whichever load runs next.
Decisions can also take stored facts back (``citystar.streaming.upkeep``); those change whole partitions.

The catch-up load runs this step inside Structured Streaming: a file stream over the landing root with
``availableNow`` takes all files not seen before as one batch, and its checkpoint keeps the progress. This
assumes a single writer per fact table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from citystar.functions import folder_date
from citystar.functions.keys import md5_key
from citystar.operators import check_overlap, first_landing, gate
from citystar.operators.relational import few_or_many, stored_copy
from citystar.plans import immigration, temperature
from citystar.sources import TABLES, Warehouse, schemas
from citystar.sources.journal import Journal
from citystar.streaming.landing import read_landed, stream_landed


@dataclass(frozen=True)
class FactLoad:
    """How one fact table is loaded from its landed source."""

    table: str
    source_schema: object
    facts: Callable[[DataFrame, Warehouse], DataFrame]
    rejects_no_key: bool
    #: Columns of a fact that its record id is the key of. It is derived from them instead of being shuffled and kept with each decision.
    key: tuple[str, ...]
    #: Landed records that give no fact, with a reason; None if the source doesn't keep them.
    unresolved: Callable[[DataFrame, Warehouse], DataFrame] | None = None
    #: Whether a partition of the table holds facts of few record months, so that one shuffle serves both the decision and the append.
    by_month: bool = False


def _temperature_facts(batch: DataFrame, wh: Warehouse) -> DataFrame:
    return temperature.temperature_facts(batch, wh.read("dimension_cities"), keep=["batch_path", "source_file"])


def _immigration_facts(batch: DataFrame, wh: Warehouse) -> DataFrame:
    decoded = immigration.decode_arrivals(batch, keep=("source_file",))
    return immigration.arrival_facts(decoded, wh.read("transportation_mode"), wh.read("visa_type"),
                                     wh.read("port_code"), wh.read("dimension_cities"), keep=["batch_path", "source_file"])


def _unresolved_arrivals(batch: DataFrame, wh: Warehouse) -> DataFrame:
    """The raw records of a batch that give no fact, as landed, with the first reason."""
    whole = batch.withColumn("landed", F.struct(*batch.columns))
    resolved = immigration.resolve_arrivals(immigration.decode_arrivals(whole, keep=("landed",)), wh.read("transportation_mode"), wh.read("visa_type"),
                                            wh.read("port_code"), wh.read("dimension_cities"))
    return resolved.where(F.col("reason").isNotNull()).select("landed.*", "reason")


TEMPERATURE = FactLoad("fact_temperature", schemas.TEMPERATURE_READINGS, _temperature_facts, False, ("city_id", "record_date"))
IMMIGRATION = FactLoad("fact_immigration", schemas.IMMIGRATION_RECORDS, _immigration_facts, True, ("record_date", "original_id"), _unresolved_arrivals, by_month=True)


class LoadState(Journal):
    """Decisions, rejects and marks of one fact table, kept under ``progress_root``."""

    def __init__(self, spark: SparkSession, progress_root: str, load: FactLoad):
        self.root = f"{progress_root.rstrip('/')}/{load.table}"
        super().__init__(spark, self.root)
        self.load = load
        self.fact_schema = TABLES[load.table].schema
        landed = [StructField("folder_date", DateType()), StructField("source_file", StringType())]
        self.looked_up_schema = StructType([*self.fact_schema.fields, *landed])
        self.staged_schema = StructType([*self.looked_up_schema.fields]).add("batch", "string").add("key_month", "date")
        self.removed_schema = StructType([*self.looked_up_schema.fields]).add("from_batch", "string").add("batch", "string").add("key_month", "date")
        self.unresolved_schema = StructType([*load.source_schema.fields, *landed[::-1]]).add("reason", "string").add("batch", "string")

    def read_decided(self, part: str, schema: StructType | str, labels: list[str] | None = None) -> DataFrame:
        """What decisions wrote under ``part``; those without their mark are left out."""
        labels = self.labels("decided") if labels is None else labels
        try:
            rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{part}").parquet(f"{self.root}/{part}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return rows.where(F.col("batch").isin(labels))

    def path(self, part: str, label: str) -> str:
        return f"{self.root}/{part}/batch={label}"

    def keyed(self, facts: DataFrame) -> DataFrame:
        """Facts with their record ids, which aren't written with them."""
        return facts.withColumn("record_id", md5_key(*[F.col(c) for c in self.load.key]))

    def written(self, part: str, label: str, schema: StructType | None = None) -> DataFrame:
        """The facts that one batch wrote under ``part``, whether or not it is decided."""
        return self.keyed(self.spark.read.schema(schema or self.looked_up_schema).parquet(self.path(part, label)))

    def staged(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Every fact that is decided to be stored, with its folder date, file and batch label, optionally for some record months."""
        staged, removed = self.keyed(self.read_decided("staged", self.staged_schema)), self.removed()
        if first is not None:
            staged, removed = [df.where(F.col("key_month").between(F.lit(first), F.lit(last))) for df in (staged, removed)]
        if not self.labels("removed"):
            return staged
        taken = removed.select(F.col("record_id").alias("_rid"), F.col("from_batch").alias("_from")).distinct()
        return staged.join(taken, (F.col("record_id") == F.col("_rid")) & (F.col("batch") == F.col("_from")), "left_anti")

    def removed(self) -> DataFrame:
        """Facts that were stored by ``from_batch`` and taken back by ``batch``."""
        return self.keyed(self.read_decided("removed", self.removed_schema))

    def changes(self, labels: list[str]) -> DataFrame:
        """The facts that some decisions store (``change`` 1) and take back (``change`` -1)."""
        stored = self.read_decided("staged", self.staged_schema, labels).withColumn("change", F.lit(1))
        removed = self.read_decided("removed", self.removed_schema, labels).drop("from_batch").withColumn("change", F.lit(-1))
        return self.keyed(stored.unionByName(removed))

    def history(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """``(record_id, folder_date, source_file)`` of all stored facts, optionally for a range of record months.

        A record id is a hash of a fixed-width record date followed by an id, so equal ids imply equal
        record dates: a batch only needs the months it spans, and the others' folders aren't read.
        """
        return self.staged(first, last).select("record_id", "folder_date", "source_file")

    def _not_withdrawn(self, rows: DataFrame) -> DataFrame:
        withdrawn = self.read_decided("withdrawn", "from_batch string, withdrawn_date date, batch string").select("from_batch", "withdrawn_date")
        return rows.join(withdrawn, (F.col("batch") == F.col("from_batch")) & (F.col("folder_date") == F.col("withdrawn_date")), "left_anti")

    def looked_up(self) -> DataFrame:
        """All facts of the loaded folders, those that weren't stored because an earlier folder had them included."""
        return self._not_withdrawn(self.keyed(self.read_decided("facts", StructType([*self.looked_up_schema.fields]).add("batch", "string"))))

    def rejected(self) -> DataFrame:
        """Facts that aren't stored for want of a record id or a folder date, with the reason."""
        return self._not_withdrawn(self.read_decided("rejected", StructType([*self.looked_up_schema.fields]).add("reason", "string").add("batch", "string")))

    def files(self) -> DataFrame:
        """``(source_file, folder_date, batch)`` of all loaded rows."""
        return self._not_withdrawn(self.read_decided("files", "source_file string, folder_date date, batch string"))

    def unresolved(self) -> DataFrame:
        """The landed records that give no fact, with the first reason, as the latest try left them."""
        tried = self.read_decided("tried", "from_batch string, batch string").select("from_batch")
        return self._not_withdrawn(self.read_decided("unresolved", self.unresolved_schema)).join(tried, F.col("batch") == F.col("from_batch"), "left_anti")

    def deal(self, facts: DataFrame, *columns: str) -> DataFrame:
        """Facts with their record month, those with equal ``columns`` in few tasks; record ids are derived there."""
        dealt = facts.withColumn("key_month", F.trunc("record_date", "month")).drop("record_id").hint("rebalance", *columns)
        return self.keyed(dealt).select(*facts.columns, "key_month")

    def write_staged(self, label: str, facts: DataFrame, part: str = "staged") -> None:
        """Write what a decision stores, or takes back, by record month."""
        rows = facts if "key_month" in facts.columns else self.deal(facts, "key_month")
        (rows.drop("record_id").write.mode("overwrite").partitionBy("key_month").option("compression", "zstd").parquet(self.path(part, label)))


def _finish(wh: Warehouse, state: LoadState, label: str) -> None:
    """Bring a decided batch into the fact table that was stopped before its mark."""
    table = state.load.table
    if wh.was_prepared(table, label):
        wh.put(table, label)
    else:  # an append: add the rows that didn't get there
        staged, names = state.staged(), state.fact_schema.names
        ids = staged.where(F.col("batch") == label).select(F.col("record_id").alias("_id")).distinct()
        same = F.col("record_id").eqNullSafe(F.col("_id"))
        due = staged.join(ids, same, "left_semi").select(*names)
        there = wh.read_or_empty(table).join(ids, same, "left_semi").select(*names)
        missing = f"{state.root}/missing/batch={label}"
        due.exceptAll(there).write.mode("overwrite").parquet(missing)
        wh.append(table, wh.spark.read.schema(state.fact_schema).parquet(missing))
    state.mark(label, "stored")


def settle(wh: Warehouse, state: LoadState) -> None:
    """Finish whatever a stop left half-done in the fact table."""
    wh.settle(state.load.table)
    for label in state.between("decided", "stored"):
        _finish(wh, state, label)


def _look_up(wh: Warehouse, state: LoadState, batch: DataFrame, label: str) -> DataFrame:
    """Write a batch's facts, its facts without a key and its records without a fact; return the facts with a key."""
    load = state.load
    if "source_file" not in batch.columns:
        batch = batch.withColumn("source_file", F.lit(None).cast("string"))
    folder = folder_date(F.col("batch_path"))
    facts = load.facts(batch, wh).withColumn("folder_date", folder).select(*state.looked_up_schema.names)
    facts.drop("record_id").write.mode("overwrite").option("compression", "zstd").parquet(state.path("facts", label))
    if load.unresolved:
        load.unresolved(batch, wh).withColumn("folder_date", folder).write.mode("overwrite").parquet(state.path("unresolved", label))
    batch.select("source_file", folder.alias("folder_date")).distinct().write.mode("overwrite").parquet(state.path("files", label))
    reason = F.when(F.col("folder_date").isNull(), "no_folder_date")
    if load.rejects_no_key:
        reason = F.when(F.col("record_id").isNull(), "no_record_id").otherwise(reason)
    judged = state.written("facts", label).withColumn("reason", reason)
    judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(state.path("rejected", label))
    return judged.where(F.col("reason").isNull()).drop("reason")


def _landed_again(facts: DataFrame) -> DataFrame:
    """The facts whose record id may be in several folders; ids are compared by a hash, which is shorter to shuffle."""
    key = F.xxhash64("record_id")
    seen = facts.where(F.col("record_id").isNotNull()).groupBy(key.alias("_hash")).agg(F.min("folder_date").alias("first"), F.max("folder_date").alias("last"))
    return facts.join(few_or_many(stored_copy(seen.where("first < last").select("_hash"), "landed-again")), key == F.col("_hash"), "left_semi")


def not_stored(decided: DataFrame, facts: DataFrame, history: DataFrame, once: bool) -> DataFrame:
    """Those of a batch's ``decided`` facts whose record id isn't in ``history``, or only from another file of their folder unless ``once``.

    ``facts`` holds the record ids of ``decided`` and is cheaper to come by. Only hashes of record ids are shuffled to find
    those that are stored; whole facts stay where they are, unless very many of their ids are.
    """
    key = F.xxhash64("record_id")
    ids, stored = [df.where(F.col("record_id").isNotNull()).select(key.alias("_hash")).distinct() for df in (facts, history)]
    again = few_or_many(stored_copy(ids.join(stored, "_hash", "left_semi"), "stored-again"))
    file = lambda name: F.when(F.col(name).isNotNull(), F.xxhash64(name))
    earlier = (history.join(again, key == F.col("_hash"), "left_semi")
               .select(F.col("record_id").alias("_rid"), F.col("folder_date").alias("_fd"), file("source_file").alias("_file")).distinct())
    known = F.col("record_id") == F.col("_rid")
    if not once:
        known &= (F.col("_fd") != F.col("folder_date")) | (F.col("_file") == file("source_file"))
    return decided.join(few_or_many(stored_copy(earlier, "stored-before")), known, "left_anti")


def store_batch(wh: Warehouse, state: LoadState, batch: DataFrame, label: str, once: bool = False,
                again: list[str] | None = None) -> DataFrame:
    """Store the facts of one batch of landed rows; return what this batch stored (with folder dates).

    ``label`` names the batch; the same label again stores nothing more. ``once`` leaves out every
    fact whose record id is stored already, from whichever folder. ``again`` names earlier batches whose
    unresolved records this batch tries again.
    """
    settle(wh, state)
    if not state.marked(label, "stored"):
        facts = _look_up(wh, state, batch, label)
        decided = first_landing(facts, suspects=_landed_again(facts))
        if state.labels("decided"):
            first, last = facts.agg(F.trunc(F.min("record_date"), "month"), F.trunc(F.max("record_date"), "month")).first()
            if first is not None:
                decided = not_stored(decided, facts, state.history(first, last), once)
        if state.load.by_month:
            decided = state.deal(decided, *TABLES[state.load.table].partition_by).persist(StorageLevel.DISK_ONLY)
        state.write_staged(label, decided)
        if again:
            wh.spark.createDataFrame([(b,) for b in again], "from_batch string").write.mode("overwrite").parquet(state.path("tried", label))
        state.mark(label, "decided")
        stored = decided if state.load.by_month else state.written("staged", label)
        wh.append(state.load.table, stored.select(*state.fact_schema.names), dealt=state.load.by_month)
        state.mark(label, "stored")
        decided.unpersist()
    return state.staged().where(F.col("batch") == label)


def load_day(wh: Warehouse, landing_root: str, load: FactLoad, day: dt.date | None = None,
             file_format: str = "parquet") -> DataFrame:
    """Append the facts of one landed day (every day when ``day`` is None), as they are.

    Running the same day twice stores its rows twice; use ``load_new_day`` for a replay-safe load.
    """
    batch = read_landed(wh.spark, landing_root, load.source_schema, day, file_format)
    facts = load.facts(batch, wh).drop("batch_path", "source_file")
    wh.append(load.table, facts)
    return facts


def load_new_day(wh: Warehouse, landing_root: str, progress_root: str, load: FactLoad, day: dt.date) -> DataFrame:
    """Store one landed day, skipping record ids already stored; rerunning the day stores nothing new."""
    batch = read_landed(wh.spark, landing_root, load.source_schema, day)
    label = f"day-{day.isoformat()}-{uuid.uuid4().hex[:8]}"
    return store_batch(wh, LoadState(wh.spark, progress_root, load), batch, label, once=True)


def catch_up(wh: Warehouse, landing_root: str, progress_root: str, load: FactLoad,
             file_format: str = "parquet") -> DataFrame:
    """Store every landed file not loaded before, then stop; return the stored fact table.

    All new files form one batch, so the result doesn't depend on the order in which they landed.
    """
    spark = wh.spark
    state = LoadState(spark, progress_root, load)

    def step(batch: DataFrame, epoch: int) -> None:
        store_batch(wh, state, batch, f"catch-up-{epoch:09d}")

    query = (stream_landed(spark, landing_root, load.source_schema, file_format)
             .writeStream.foreachBatch(step)
             .option("checkpointLocation", f"{state.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return wh.read_or_empty(load.table)


def gated_day(wh: Warehouse, temperature_root: str, immigration_root: str, progress_root: str,
              day: dt.date) -> list:
    """The daily run: temperatures, their check, then arrivals and their check.

    A failed check raises ``QualityError`` with the report so far; later steps do not run and
    rows already stored stay. Returns the report rows, each tagged with the day.
    """
    spark = wh.spark
    report = []
    temps = read_landed(spark, temperature_root, schemas.TEMPERATURE_READINGS, day)
    load_new_day(wh, temperature_root, progress_root, TEMPERATURE, day)
    report += gate(check_overlap(temps.where(F.col("country") == "United States"), wh.read("fact_temperature"),
                                 ["record_date"], "temperature_date_overlap", "fact_temperature"))
    arrivals = read_landed(spark, immigration_root, schemas.IMMIGRATION_RECORDS, day)
    load_new_day(wh, immigration_root, progress_root, IMMIGRATION, day)
    report += gate(check_overlap(immigration.decode_arrivals(arrivals), wh.read("fact_immigration"),
                                 ["original_id", "record_date"], "immigration_key_overlap", "fact_immigration"))
    return [(day, *r) for r in report]
