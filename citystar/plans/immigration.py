"""Immigration (arrival) facts: decoding, lookups, rejects, and audits of the raw records.

A raw record becomes a fact when its transport mode, visa category and entry port are known and
the port's name, with the traveller's address state, names a dimension city. Lookups are equality
joins, so NULL or unknown codes drop the record; ``resolve_arrivals`` keeps those records with the
first reason they fail instead of losing them silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.functions import compact_date, day_offset_date, folder_date, md5_key, truncated
from citystar.operators import first_failing, first_landing, matched_flag, stored_copy
from citystar.sources import schemas

DECODED_COLUMNS = [
    "record_id", "original_id", "record_date", "record_year", "record_month", "ins_num",
    "admission_number", "admission_date", "country_of_citizen_code", "country_of_resident_code",
    "port_id", "address_state", "mode_id", "visa_id", "visa_type", "visa_post", "birth_year",
    "arrival_date", "arrival_flag", "occupation", "flight_number", "airline", "departure_date",
    "departure_flag", "update_flag", "match_flag", "batch_path",
]

# Raw columns carried next to the decoded ones for reject reports.
RAW_KEEP = ["cicid", "i94port", "i94addr", "dtaddto"]


def decode_arrivals(raw: DataFrame, keep_raw: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every raw record into typed values and add its record key; ``keep`` names more columns to pass on."""
    c = F.col
    decoded = raw.select(
        *([c(k).alias(f"raw_{k}") for k in RAW_KEEP] if keep_raw else []),
        truncated(c("cicid"), "bigint").alias("original_id"),
        compact_date(c("dtadfile"), "yyyyMMdd").alias("record_date"),
        truncated(c("i94yr")).alias("record_year"),
        truncated(c("i94mon")).alias("record_month"),
        c("insnum").alias("ins_num"),
        truncated(c("admnum"), "bigint").alias("admission_number"),
        compact_date(c("dtaddto"), "MMddyyyy").alias("admission_date"),
        truncated(c("i94cit")).alias("country_of_citizen_code"),
        truncated(c("i94res")).alias("country_of_resident_code"),
        c("i94port").alias("port_id"),
        F.upper(c("i94addr")).alias("address_state"),
        truncated(c("i94mode")).alias("mode_id"),
        truncated(c("i94visa")).alias("visa_id"),
        c("visatype").alias("visa_type"),
        c("visapost").alias("visa_post"),
        truncated(c("biryear")).alias("birth_year"),
        day_offset_date(c("arrdate")).alias("arrival_date"),
        c("entdepa").alias("arrival_flag"),
        c("occup").alias("occupation"),
        c("fltno").alias("flight_number"),
        c("airline"),
        day_offset_date(c("depdate")).alias("departure_date"),
        c("entdepd").alias("departure_flag"),
        c("entdepu").alias("update_flag"),
        c("matflag").alias("match_flag"),
        c("batch_path"),
        *keep,
    )
    keyed = decoded.withColumn("record_id", md5_key(c("record_date"), c("original_id")))
    return keyed.select(*DECODED_COLUMNS, *keep, *([f"raw_{k}" for k in RAW_KEEP] if keep_raw else []))


def _lookups(modes: DataFrame, visas: DataFrame, ports: DataFrame, cities: DataFrame):
    mode = modes.select(F.col("mode_id").alias("_mode_id"), F.col("mode").alias("transportation_mode"))
    visa = visas.select(F.col("visa_id").alias("_visa_id"), F.col("visa_type").alias("visa_category"))
    port = ports.select(F.col("port_id").alias("_port_id"), F.upper("port_name").alias("_port_up"),
                        F.upper("region_code").alias("_region_up"))
    city = cities.select(F.col("city_id").alias("port_city_id"), F.upper("city").alias("_city_up"),
                         F.upper("state_code").alias("_state_up")).distinct()
    return mode, visa, port, city


def arrival_facts(decoded: DataFrame, modes: DataFrame, visas: DataFrame, ports: DataFrame,
                  cities: DataFrame, state_from: str = "address", keep: list[str] | None = None) -> DataFrame:
    """Inner-join the four lookups; one fact per kept record and matching city id.

    ``state_from="address"`` matches the city with the traveller's address state (the stored
    load); ``"port"`` uses the port's own region code instead.
    """
    mode, visa, port, city = _lookups(modes, visas, ports, cities)
    joined = (decoded.join(mode, decoded["mode_id"] == mode["_mode_id"])
              .join(visa, F.col("visa_id") == F.col("_visa_id"))
              .join(port, F.col("port_id") == F.col("_port_id")))
    state = F.col("address_state") if state_from == "address" else F.col("_region_up")
    matched = joined.join(city, (F.col("_port_up") == F.col("_city_up")) & (state == F.col("_state_up")))
    return matched.select(*schemas.FACT_IMMIGRATION.names, *(keep or []))


def resolve_arrivals(decoded: DataFrame, modes: DataFrame, visas: DataFrame, ports: DataFrame,
                     cities: DataFrame) -> DataFrame:
    """Every decoded record, once, with ``reason``: its first failing lookup, or NULL for facts.

    Each test is a membership flag against a distinct key set, so a lookup that repeats a key never
    repeats a record. A port resolves to a city when any of its rows names a dimension city in the
    record's address state.
    """
    mode, visa, port, city = _lookups(modes, visas, ports, cities)
    # Stored, as the estimated size of a join would have all records shuffled to meet these few pairs.
    resolvable = stored_copy(port.join(city, F.col("_port_up") == F.col("_city_up"))
                             .select(F.col("_port_id").alias("port"), F.col("_state_up").alias("state")).distinct(), "port-states")
    flagged = matched_flag(decoded, mode, [(F.col("mode_id"), "_mode_id")], "_has_mode")
    flagged = matched_flag(flagged, visa, [(F.col("visa_id"), "_visa_id")], "_has_visa")
    flagged = matched_flag(flagged, port, [(F.col("port_id"), "_port_id")], "_has_port")
    flagged = matched_flag(flagged, resolvable, [(F.col("port_id"), "port"), (F.col("address_state"), "state")],
                           "_has_city")
    reason = first_failing([
        (~F.col("_has_mode"), "no_mode"),
        (~F.col("_has_visa"), "no_visa"),
        (~F.col("_has_port"), "no_port"),
        (~F.col("_has_city"), "no_city"),
    ])
    return flagged.withColumn("reason", reason).drop("_has_mode", "_has_visa", "_has_port", "_has_city")


def arrival_rejects(resolved: DataFrame) -> DataFrame:
    """Raw records that give no fact, with the first reason; repeated raw rows repeat."""
    return (resolved.where(F.col("reason").isNotNull())
            .select(F.col("raw_cicid").alias("cicid"), "batch_path", F.col("raw_i94port").alias("i94port"),
                    F.col("raw_i94addr").alias("i94addr"), "reason"))


def stored_arrivals(decoded: DataFrame, modes: DataFrame, visas: DataFrame, ports: DataFrame,
                    cities: DataFrame, with_folder: bool = False) -> DataFrame:
    """The facts a complete catch-up over every landed folder stores.

    Facts with a NULL record id are rejected; the rest are stored from their record id's earliest
    folder only, so re-deliveries in later folders add nothing. Records that landed in several folders are found by
    their own columns first; only those are looked up twice.
    """
    def facts(records: DataFrame) -> DataFrame:
        found = arrival_facts(records, modes, visas, ports, cities, keep=["batch_path"]).where(F.col("record_id").isNotNull())
        return found.withColumn("folder_date", folder_date(F.col("batch_path"))).drop("batch_path")

    # Equal record ids have equal original ids. Hashes of paths are compared, as the least text of a group costs a sort.
    path = F.xxhash64("batch_path")
    ids = decoded.where(F.col("original_id").isNotNull()).groupBy("original_id").agg(F.min(path).alias("one"), F.max(path).alias("other"))
    again = stored_copy(ids.where("one < other").select("original_id"), "landed-again")
    stored = first_landing(facts(decoded), suspects=facts(decoded.join(again, "original_id", "left_semi")))
    return stored if with_folder else stored.drop("folder_date")


# ---- audits of the raw records ---------------------------------------------------------------

def duplicate_records(raw: DataFrame) -> DataFrame:
    """Record ids (``cicid``) on more than one row: exact repeats, re-deliveries or conflicts."""
    content = [c for c in raw.columns if c != "batch_path"]
    groups = raw.groupBy("cicid").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.count_distinct("batch_path").alias("n_folders"))
    versions = (raw.select(*content).distinct().groupBy("cicid")
                .agg(F.count(F.lit(1)).alias("n_versions")).withColumnRenamed("cicid", "_cicid"))
    return (groups.where(F.col("n_rows") > 1)
            .join(versions, F.col("cicid").eqNullSafe(F.col("_cicid")))
            .select("cicid", "n_rows", "n_folders", "n_versions"))


def late_records(raw: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per landing folder, records landing more than ``lag_days`` after their file date."""
    lag = F.datediff(folder_date(F.col("batch_path")), compact_date(F.col("dtadfile"), "yyyyMMdd"))
    return (raw.select(folder_date(F.col("batch_path")).alias("folder_date"), lag.alias("_lag"))
            .where(F.col("_lag").isNotNull() & (F.col("_lag") > lag_days))
            .groupBy("folder_date").agg(F.count(F.lit(1)).alias("n_late"),
                                        F.max("_lag").cast("int").alias("max_days_late")))


def port_state_mismatch(raw: DataFrame, ports: DataFrame) -> DataFrame:
    """Per port with a region, how often the traveller's address state is missing or another state."""
    kept = ports.where(F.col("region_code").isNotNull() & (F.col("region_code") != ""))
    per_port = (raw.join(kept.select(F.col("port_id").alias("i94port"), "region_code"), "i94port")
                .groupBy("i94port").agg(
                    F.count(F.lit(1)).alias("n_records"),
                    F.count_if(F.col("i94addr").isNull()).cast("bigint").alias("n_null_state"),
                    F.count_if(F.col("i94addr").isNotNull()
                               & (F.upper("i94addr") != F.upper("region_code"))).cast("bigint")
                    .alias("n_other_state")))
    zero = F.lit(0).cast("bigint")
    return (kept.join(per_port, kept["port_id"] == per_port["i94port"], "left")
            .select("port_id", "region_code",
                    *[F.coalesce(F.col(n), zero).alias(n) for n in ("n_records", "n_null_state", "n_other_state")]))


def unmatched_ports(ports: DataFrame, cities: DataFrame, raw: DataFrame) -> DataFrame:
    """Ports whose name and region name no dimension city, with how many records use them."""
    city_keys = cities.select(F.upper("city").alias("_c"), F.upper("state_code").alias("_s")).distinct()
    unmatched = ports.join(city_keys, (F.upper("port_name") == F.col("_c"))
                           & (F.upper("region_code") == F.col("_s")), "left_anti")
    uses = raw.groupBy(F.col("i94port").alias("_port")).agg(F.count(F.lit(1)).alias("n_records"))
    return (unmatched.join(uses, unmatched["port_id"] == uses["_port"], "left")
            .select("port_id", "port_name", "region_code",
                    F.coalesce("n_records", F.lit(0).cast("bigint")).alias("n_records")))


def resolution_by_rule(decoded: DataFrame, modes: DataFrame, visas: DataFrame, ports: DataFrame,
                       cities: DataFrame) -> DataFrame:
    """Facts per port and port city under each city rule: the address state and the port's region.

    A port whose rows land on different cities under the two rules shows one row per city with
    the two counts side by side (0 where a rule never picks that city).
    """
    def per_city(state_from: str, name: str) -> DataFrame:
        facts = arrival_facts(decoded, modes, visas, ports, cities, state_from=state_from, keep=["port_id"])
        return facts.groupBy("port_id", "port_city_id").agg(F.count(F.lit(1)).alias(name))

    zero = F.lit(0).cast("bigint")
    joined = per_city("address", "n_by_address").join(per_city("port", "n_by_region"),
                                                       ["port_id", "port_city_id"], "full")
    return joined.select("port_id", "port_city_id", F.coalesce("n_by_address", zero).alias("n_by_address"),
                         F.coalesce("n_by_region", zero).alias("n_by_region"))
