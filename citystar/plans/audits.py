"""Profiles and audits of the raw inputs and the built tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.functions import folder_date, port_region, state_from_region
from citystar.operators.relational import values_hash


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: all rows and NULL rows. One scan per table, one aggregate each."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
        long = counts.unpivot(["_rows"], df.columns, "column_name", "n_null")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("_rows").alias("n_rows"), "n_null"))
    return reduce(DataFrame.unionByName, parts)


def unknown_state_codes(state_codes: DataFrame, demographics: DataFrame, airports: DataFrame,
                        ports: DataFrame, arrivals: DataFrame) -> DataFrame:
    """State codes used by a source but missing from the state code list, with rows using each."""
    used = reduce(DataFrame.unionByName, [
        demographics.select(F.lit("demographics").alias("source"), F.col("state_code").alias("code")),
        airports.where(F.col("country") == "US").select(
            F.lit("airport_codes").alias("source"), state_from_region(F.col("region")).alias("code")),
        ports.select(F.lit("port_codes").alias("source"), port_region(F.col("port")).alias("code")),
        arrivals.select(F.lit("immigration_records").alias("source"), F.upper("i94addr").alias("code")),
    ])
    known = state_codes.select(F.col("state_code").alias("code")).distinct()
    return (used.where(F.col("code").isNotNull()).join(known, "code", "left_anti")
            .groupBy("source", "code").agg(F.count(F.lit(1)).alias("n_rows")))


def folder_volumes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows per landed file (``batch_path``) of each source.

    Rows are told apart by two 64-bit hashes, which take a task far less memory than whole rows.
    """
    parts = []
    for name, df in tables.items():
        hashed = df.select("batch_path", values_hash(df).alias("_one"), F.xxhash64(F.lit(1), *df.columns).alias("_other"))
        copies = hashed.groupBy(*hashed.columns).agg(F.count(F.lit(1)).alias("_copies"))
        files = copies.groupBy("batch_path").agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        parts.append(files.select(F.lit(name).alias("source"), "batch_path", folder_date(F.col("batch_path")).alias("folder_date"),
                                  "n_rows", "n_distinct"))
    return reduce(DataFrame.unionByName, parts)


def race_shares(races: DataFrame) -> DataFrame:
    totals = races.groupBy(F.col("city_id").alias("_cid")).agg(
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("city_total"))
    joined = races.join(totals, races["city_id"].eqNullSafe(totals["_cid"]))
    share = F.when(F.col("city_total") != 0, F.col("population") / F.col("city_total"))
    return joined.select("record_id", "city_id", "race", "population", "city_total", share.alias("share"))


def city_profiles(cities: DataFrame, races: DataFrame, airports: DataFrame, arrivals: DataFrame,
                  temperature: DataFrame) -> DataFrame:
    """One wide row per city id, every measure pre-aggregated to the city before the joins."""
    zero = F.lit(0).cast("bigint")
    base = cities.groupBy("city_id").agg(F.min("city").alias("city"), F.min("state").alias("state"),
                                         F.max("total_population").alias("total_population"))
    n_races = races.groupBy("city_id").agg(F.count(F.lit(1)).alias("n_races"))
    n_airports = airports.groupBy("city_id").agg(F.count_distinct("airport_id").alias("n_airports"))
    n_arrivals = arrivals.groupBy(F.col("port_city_id").alias("city_id")).agg(F.count(F.lit(1)).alias("n_arrivals"))
    temps = temperature.groupBy("city_id").agg(F.avg("average_temp").alias("avg_temp"),
                                               F.min("record_date").alias("first_reading"),
                                               F.max("record_date").alias("last_reading"))
    joined = (base.join(n_races, "city_id", "left").join(n_airports, "city_id", "left")
              .join(n_arrivals, "city_id", "left").join(temps, "city_id", "left"))
    return joined.select("city_id", "city", "state", "total_population",
                         *[F.coalesce(n, zero).alias(n) for n in ("n_races", "n_airports", "n_arrivals")],
                         "avg_temp", "first_reading", "last_reading")
