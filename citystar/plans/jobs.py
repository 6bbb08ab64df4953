"""Runnable jobs: each takes a session and the folder of raw input tables, returns a DataFrame.

Jobs that build a stored table write it into a fresh warehouse under the session's shared
folder (``spark.checkpoint.dir``), read it back through its declared schema and return that.
Analyses over stored facts use the facts a complete catch-up over all landed folders stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystar.functions import folder_date, state_from_region
from citystar.operators import check_not_empty, check_overlap, first_landing, gate
from citystar.plans import airports, arrivals, audits, build, cities, codes, dependencies, immigration, matching, temperature
from citystar.plans.context import Inputs
from citystar.session import new_work_dir
from citystar.sources import Warehouse, schemas


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def _report_frame(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rows], schemas.QUALITY_REPORT)


# ---- decoding --------------------------------------------------------------------------------

def decode_immigration_fields(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).decoded_arrivals


def clean_temperature_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return temperature.clean_coordinates(Inputs(spark, root).raw.temperature_readings())


def parse_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    parsed = airports.parse_airports(Inputs(spark, root).raw.airport_codes())
    return parsed.select("airport_id", "country", "region", "coordinate", "state_code", "latitude", "longitude")


# ---- city dimension --------------------------------------------------------------------------

def assign_city_ids(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).numbered_cities


def enrich_cities_with_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).enriched_cities


def find_ambiguous_city_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return cities.ambiguous_coordinates(Inputs(spark, root).enriched_cities)


def conflicting_city_measures(spark: SparkSession, root: str) -> DataFrame:
    return cities.conflicting_measures(Inputs(spark, root).raw.demographics())


def ambiguous_city_clusters(spark: SparkSession, root: str) -> DataFrame:
    return cities.city_clusters(Inputs(spark, root).enriched_cities)


def incremental_city_ids(spark: SparkSession, root: str) -> DataFrame:
    """Extend a dimension built from the cities named A to M with every other city."""
    demographics = Inputs(spark, root).raw.demographics()
    old = cities.numbered_cities(demographics.where(F.col("city").rlike("^[A-M]")))
    return cities.extend_city_ids(old, demographics)


def build_city_dimension(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, "city-dimension")
    build.store_city_dimension(wh, Inputs(spark, root).city_dimension)
    return wh.read("dimension_cities")


def build_race_facts(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, "race-facts")
    build.store_table(wh, "fact_races", Inputs(spark, root).race_facts)
    return wh.read("fact_races")


def build_port_dimension(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, "port-dimension")
    build.store_table(wh, "port_code", Inputs(spark, root).ports, ["port_id"])
    return wh.read("port_code")


def build_country_dimension(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, "country-dimension")
    countries = codes.typed_copy(Inputs(spark, root).raw.country_codes(), ["country_code", "country"])
    build.store_table(wh, "dimension_countries", countries, ["country_code"])
    return wh.read("dimension_countries")


def build_visa_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, "visa-dimension")
    build.store_table(wh, "visa_type", codes.typed_copy(Inputs(spark, root).raw.visa_types(),
                                                        ["visa_id", "visa_type"]))
    return wh.read("visa_type")


def build_transport_mode_dimension(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, "mode-dimension")
    build.store_table(wh, "transportation_mode", codes.typed_copy(Inputs(spark, root).raw.transport_modes(),
                                                                  ["mode_id", "mode"]))
    return wh.read("transportation_mode")


# ---- fact loads ------------------------------------------------------------------------------

def _stored_cities(spark: SparkSession, inputs: Inputs, label: str) -> Warehouse:
    """A fresh warehouse holding the city dimension, for fact loads to read."""
    wh = _warehouse(spark, label)
    build.store_city_dimension(wh, inputs.corrected_cities)
    return wh


def load_airport_facts(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    wh = _stored_cities(spark, inputs, "airport-facts")
    facts = airports.airport_facts(inputs.raw.airport_codes(), wh.read("dimension_cities"))
    build.store_table(wh, "fact_airports", facts)
    return wh.read("fact_airports")


def load_temperature_facts(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    wh = _stored_cities(spark, inputs, "temperature-facts")
    wh.append("fact_temperature", temperature.temperature_facts(inputs.raw.temperature_readings(),
                                                                wh.read("dimension_cities")))
    return wh.read("fact_temperature")


def load_immigration_facts(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    wh = _stored_cities(spark, inputs, "immigration-facts")
    build.store_table(wh, "port_code", inputs.ports)
    build.store_table(wh, "visa_type", inputs.raw.visa_types())
    build.store_table(wh, "transportation_mode", inputs.raw.transport_modes())
    facts = immigration.arrival_facts(inputs.decoded_arrivals, wh.read("transportation_mode"),
                                      wh.read("visa_type"), wh.read("port_code"), wh.read("dimension_cities"))
    wh.append("fact_immigration", facts)
    return wh.read("fact_immigration")


def immigration_by_port_region(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return immigration.arrival_facts(inputs.decoded_arrivals, inputs.raw.transport_modes(),
                                     inputs.raw.visa_types(), inputs.ports, inputs.city_dimension,
                                     state_from="port")


# ---- rejects and reviews ---------------------------------------------------------------------

def immigration_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival records the load drops, stored beside the fact table and read back."""
    wh = _warehouse(spark, "immigration-rejects")
    rejects = immigration.arrival_rejects(Inputs(spark, root).resolved_arrivals)
    return wh.replace_side("immigration/rejected_records.parquet", rejects)


def temperature_rejects(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return temperature.temperature_rejects(inputs.raw.temperature_readings(), inputs.city_dimension)


def airport_rejects(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return airports.airport_rejects(inputs.raw.airport_codes(), inputs.city_dimension)


def preview_failing_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` rejected arrival records in a fixed order, numbered from 1.

    The limit is the feature: a reviewer's extract. It runs as a distributed top-k, so only
    ``n`` rows per task reach the final merge.
    """
    order = [F.col(c).asc_nulls_first() for c in ("reason", "batch_path", "cicid", "i94port", "i94addr")]
    top = immigration.arrival_rejects(Inputs(spark, root).resolved_arrivals).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order))
                      .cast("int").alias("position"), "cicid", "batch_path", "i94port", "i94addr", "reason")


def address_port_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return immigration.port_state_mismatch(inputs.raw.immigration_records(), inputs.ports)


def unmatched_port_labels(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return immigration.unmatched_ports(inputs.ports, inputs.city_dimension, inputs.raw.immigration_records())


def duplicate_immigration_records(spark: SparkSession, root: str) -> DataFrame:
    return immigration.duplicate_records(Inputs(spark, root).raw.immigration_records())


def late_immigration_records(spark: SparkSession, root: str) -> DataFrame:
    return immigration.late_records(Inputs(spark, root).raw.immigration_records())


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = Inputs(spark, root).raw
    return audits.null_profile({name: raw.table(name) for name in schemas.RAW})


def validate_state_codes(spark: SparkSession, root: str) -> DataFrame:
    raw = Inputs(spark, root).raw
    return audits.unknown_state_codes(raw.state_codes(), raw.demographics(), raw.airport_codes(),
                                      raw.port_codes(), raw.immigration_records())


def landing_folder_volumes(spark: SparkSession, root: str) -> DataFrame:
    raw = Inputs(spark, root).raw
    return audits.folder_volumes({"temperature_readings": raw.temperature_readings(),
                                  "immigration_records": raw.immigration_records()})


def daily_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per landed immigration folder: raw rows against rejected, loaded, skipped and keyless facts."""
    inputs = Inputs(spark, root)
    zero = F.lit(0).cast("bigint")
    raw = (inputs.raw.immigration_records().select(folder_date(F.col("batch_path")).alias("folder_date"))
           .where(F.col("folder_date").isNotNull()).groupBy("folder_date").agg(F.count(F.lit(1)).alias("n_raw")))
    rejected = (inputs.resolved_arrivals.where(F.col("reason").isNotNull())
                .groupBy(folder_date(F.col("batch_path")).alias("folder_date"))
                .agg(F.count(F.lit(1)).alias("n_rejected")))
    facts = (immigration.arrival_facts(inputs.decoded_arrivals, *inputs.lookups(), keep=["batch_path"])
             .withColumn("folder_date", folder_date(F.col("batch_path"))))
    stored = first_landing(facts.where(F.col("record_id").isNotNull()))
    per_facts = facts.groupBy("folder_date").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_if(F.col("record_id").isNull()).cast("bigint").alias("n_no_key"))
    per_stored = stored.groupBy("folder_date").agg(F.count(F.lit(1)).alias("n_stored"))
    out = (raw.join(rejected, "folder_date", "left").join(per_facts, "folder_date", "left")
           .join(per_stored, "folder_date", "left"))
    n = {c: F.coalesce(F.col(c), zero) for c in ("n_raw", "n_rejected", "n_facts", "n_stored", "n_no_key")}
    return out.select("folder_date", n["n_raw"].alias("n_raw"), n["n_rejected"].alias("n_rejected"),
                      n["n_facts"].alias("n_facts"), n["n_stored"].alias("n_stored"),
                      (n["n_facts"] - n["n_stored"] - n["n_no_key"]).alias("n_skipped"),
                      n["n_no_key"].alias("n_no_key"))


# ---- quality gates ---------------------------------------------------------------------------

def check_temperature_load(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    batch = inputs.raw.temperature_readings()
    report = check_overlap(batch.where(F.col("country") == "United States"), inputs.temperature_facts,
                           ["record_date"], "temperature_date_overlap", "fact_temperature")
    return _report_frame(spark, gate(report))


def check_immigration_load(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    report = check_overlap(inputs.decoded_arrivals, inputs.arrival_facts, ["original_id", "record_date"],
                           "immigration_key_overlap", "fact_immigration")
    return _report_frame(spark, gate(report))


# ---- analyses of stored arrivals -------------------------------------------------------------

def monthly_arrivals_by_port_city_mode(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.monthly_by_port_city_mode(Inputs(spark, root).stored_arrivals)


def arrivals_by_citizenship_and_visa(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.by_citizenship_and_visa(Inputs(spark, root).stored_arrivals)


def top_ports_by_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.top_port_cities(Inputs(spark, root).stored_arrivals)


def top_airlines_per_port_city(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.top_airlines(Inputs(spark, root).stored_arrivals)


def arrivals_per_capita(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return arrivals.per_capita(inputs.stored_arrivals, inputs.city_dimension)


def state_rollup_of_arrivals(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return arrivals.state_rollup(inputs.stored_arrivals, inputs.city_dimension)


def stay_length_by_visa_category(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.stay_length(Inputs(spark, root).stored_arrivals)


def overstays_by_visa_type(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.overstays(Inputs(spark, root).stored_arrivals)


def arrivals_age_bands(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.age_bands(Inputs(spark, root).stored_arrivals)


def visa_mix_cube(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.visa_mode_cube(Inputs(spark, root).stored_arrivals)


def arrivals_with_country_names(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return arrivals.with_country_names(inputs.stored_arrivals, inputs.raw.country_codes())


def arrivals_with_monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return arrivals.with_monthly_temperature(inputs.stored_arrivals, inputs.stored_temperature)


def port_city_arrival_growth(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.monthly_growth(Inputs(spark, root).stored_arrivals)


def running_arrivals_per_city(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.running_daily(Inputs(spark, root).stored_arrivals)


def travellers_present_by_day(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.travellers_present(Inputs(spark, root).stored_arrivals)


def publish_anonymous_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrival counts for publication: no row tells of fewer than ten travellers."""
    inputs = Inputs(spark, root)
    return arrivals.anonymous_counts(inputs.stored_arrivals, inputs.city_dimension, new_work_dir(spark, "anonymous-arrivals"))


def busiest_day_per_port_city(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.busiest_day(Inputs(spark, root).stored_arrivals)


def arrivals_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.weekday_profile(Inputs(spark, root).stored_arrivals)


def traveller_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.returning_travellers(Inputs(spark, root).stored_arrivals)


def approx_distinct_travellers_per_port_month(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.approx_travellers(Inputs(spark, root).stored_arrivals)


def approx_stay_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.approx_stay_quantiles(Inputs(spark, root).stored_arrivals)


# ---- analyses of stored temperatures ---------------------------------------------------------

def monthly_city_temperature(spark: SparkSession, root: str) -> DataFrame:
    return temperature.monthly_city_temperature(Inputs(spark, root).stored_temperature)


def city_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return temperature.temperature_anomalies(Inputs(spark, root).stored_temperature)


def city_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    return temperature.temperature_trend(Inputs(spark, root).stored_temperature)


def complete_city_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperatures per city with as few gaps as nearby stations allow."""
    inputs = Inputs(spark, root)
    return temperature.complete_series(inputs.raw.temperature_readings(), temperature.city_positions(inputs.city_dimension, inputs.airport_facts))


def temperature_coverage_by_city(spark: SparkSession, root: str) -> DataFrame:
    return temperature.temperature_coverage(Inputs(spark, root).stored_temperature)


def temperature_extremes_by_city(spark: SparkSession, root: str) -> DataFrame:
    return temperature.temperature_extremes(Inputs(spark, root).stored_temperature)


def fill_missing_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return temperature.fill_missing(Inputs(spark, root).stored_temperature)


# ---- city-level analyses ---------------------------------------------------------------------

def airports_per_city_by_type(spark: SparkSession, root: str) -> DataFrame:
    return airports.airports_per_city_by_type(Inputs(spark, root).airport_facts)


def airports_by_state_and_type(spark: SparkSession, root: str) -> DataFrame:
    return airports.airports_by_state_and_type(Inputs(spark, root).raw.airport_codes())


def _placed_by_distance(inputs: Inputs) -> DataFrame:
    rejects = airports.airport_rejects(inputs.raw.airport_codes(), inputs.city_dimension)
    unplaced = rejects.where(F.col("reason") == "no_city").select("airport_id").distinct()
    located = (airports.parse_airports(inputs.raw.airport_codes())
               .join(unplaced, "airport_id", "left_semi")
               .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("airport_id", "latitude", "longitude").distinct())
    return airports.nearest_city(located, inputs.city_dimension)


def airport_nearest_city(spark: SparkSession, root: str) -> DataFrame:
    """Place US airports whose municipality matched no city at the nearest city within 50 km."""
    return _placed_by_distance(Inputs(spark, root))


def airport_facts_with_nearest_city(spark: SparkSession, root: str) -> DataFrame:
    """The airport facts with the airports placed by distance, stored by city and read back."""
    inputs = Inputs(spark, root)
    facts = airports.with_nearest_cities(inputs.airport_facts, inputs.raw.airport_codes(), _placed_by_distance(inputs))
    stored = _warehouse(spark, "placed-airports").replace_side("airports/placed_airports.parquet", facts, ["city_id"])
    gate(check_not_empty(stored, "placed_airports"))
    return stored


def correction_candidates(spark: SparkSession, root: str) -> DataFrame:
    """A proposed coordinate correction for each city whose stations are ambiguous."""
    inputs = Inputs(spark, root)
    return cities.correction_candidates(inputs.enriched_cities, inputs.airport_facts)


def suggest_cities_for_unmatched_names(spark: SparkSession, root: str) -> DataFrame:
    """The likely city of each airport municipality and port name that matched none."""
    inputs = Inputs(spark, root)
    municipalities = (airports.airport_rejects(inputs.raw.airport_codes(), inputs.city_dimension).where("reason = 'no_city' AND city IS NOT NULL")
                      .select(F.lit("airport_codes").alias("source"), F.col("city").alias("name"), state_from_region(F.col("region")).alias("state_code")))
    ports = (immigration.unmatched_ports(inputs.ports, inputs.city_dimension, inputs.raw.immigration_records()).where("region_code IS NOT NULL")
             .select(F.lit("port_codes").alias("source"), F.col("port_name").alias("name"), F.col("region_code").alias("state_code")))
    return matching.nearest_cities(municipalities.unionByName(ports), inputs.city_dimension)


def demographic_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which demographic columns belong to the city, to the state and to the race row."""
    return dependencies.minimal_dependencies(Inputs(spark, root).raw.demographics())


def race_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    return audits.race_shares(Inputs(spark, root).race_facts)


def city_profile(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return audits.city_profiles(inputs.city_dimension, inputs.race_facts, inputs.airport_facts,
                                inputs.stored_arrivals, inputs.stored_temperature)


# ---- forecasts and models --------------------------------------------------------------------

def forecast_monthly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Next three months of arrivals per port city, from a linear trend of its monthly history."""
    from citystar.plans import forecast

    return forecast.linear_trend_forecast(forecast.monthly_history(Inputs(spark, root).stored_arrivals))


def predict_overstay_risk(spark: SparkSession, root: str) -> DataFrame:
    """Overstay probability of each open stored arrival, learned from closed ones."""
    from citystar.plans import risk

    return risk.score_open_records(Inputs(spark, root).stored_arrivals)


def port_city_resolution_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Arrival facts per port and city under the address-state rule and the port-region rule."""
    inputs = Inputs(spark, root)
    return immigration.resolution_by_rule(inputs.decoded_arrivals, *inputs.lookups())
