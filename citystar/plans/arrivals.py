"""Analyses over the stored immigration facts.

Every function takes the fact table (stored columns) and returns an aggregate. Grouping keys with
NULL values form their own groups, as in SQL ``GROUP BY``. Aggregations are partial (map-side)
before their shuffle, so a hot port city holding a large share of the rows is combined within
each task first.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystar.functions import iso_weekday



def count_by(facts: DataFrame, keys: list[str], name: str = "n_arrivals") -> DataFrame:
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def monthly_by_port_city_mode(facts: DataFrame) -> DataFrame:
    return count_by(facts, ["port_city_id", "record_year", "record_month", "transportation_mode"])


def by_citizenship_and_visa(facts: DataFrame) -> DataFrame:
    return count_by(facts, ["record_year", "record_month", "country_of_citizen_code", "visa_category"])


def top_port_cities(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest port cities of each record month (count desc, then city id)."""
    counts = count_by(facts.where(F.col("record_year").isNotNull() & F.col("record_month").isNotNull()),
                      ["record_year", "record_month", "port_city_id"])
    order = Window.partitionBy("record_year", "record_month").orderBy(
        F.col("n_arrivals").desc(), F.col("port_city_id").asc_nulls_first())
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("record_year", "record_month", "rank", "port_city_id", "n_arrivals"))


def top_airlines(facts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` airlines carrying most arrivals into each port city (count desc, then code)."""
    counts = count_by(facts.where(F.col("airline").isNotNull()), ["port_city_id", "airline"])
    order = Window.partitionBy("port_city_id").orderBy(F.col("n_arrivals").desc(), F.col("airline").asc())
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("port_city_id", "rank", "airline", "n_arrivals"))


def city_populations(cities: DataFrame) -> DataFrame:
    """Largest known total population per city id."""
    return cities.groupBy("city_id").agg(F.max("total_population").alias("total_population"))


def per_capita(facts: DataFrame, cities: DataFrame) -> DataFrame:
    counts = count_by(facts, ["port_city_id", "record_year"])
    pops = city_populations(cities).withColumnRenamed("city_id", "port_city_id")
    rate = F.when(F.col("total_population") != 0,
                  F.col("n_arrivals") * F.lit(1000.0) / F.col("total_population"))
    return (counts.join(pops, "port_city_id", "left")
            .select("port_city_id", "record_year", "n_arrivals", "total_population",
                    rate.alias("arrivals_per_1000")))


def state_rollup(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Arrivals per port city, per state and in total, in one rollup."""
    states = (cities.groupBy("city_id").agg(F.min("state_code").alias("state_code"))
              .withColumnRenamed("city_id", "port_city_id"))
    located = facts.select("port_city_id").join(states, "port_city_id", "left")
    rolled = located.rollup("state_code", "port_city_id").agg(
        F.count(F.lit(1)).alias("n_arrivals"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("city")).when(F.col("_gid") == 1, F.lit("state"))
             .otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "state_code", "port_city_id", "n_arrivals")


def _stay():
    return F.datediff(F.col("departure_date"), F.col("arrival_date"))


def stay_length(facts: DataFrame) -> DataFrame:
    stay = _stay()
    ok = stay.isNotNull() & (stay >= 0)
    return facts.groupBy("visa_category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("departure_date").isNull()).cast("bigint").alias("n_open"),
        F.count_if(stay < 0).cast("bigint").alias("n_negative"),
        F.count_if(ok).cast("bigint").alias("n_stays"),
        F.avg(F.when(ok, stay)).alias("avg_stay"),
        F.min(F.when(ok, stay)).alias("min_stay"),
        F.max(F.when(ok, stay)).alias("max_stay"),
    )


def overstays(facts: DataFrame) -> DataFrame:
    checked = F.col("admission_date").isNotNull() & F.col("departure_date").isNotNull()
    out = facts.groupBy("visa_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(checked).cast("bigint").alias("n_checked"),
        F.count_if(checked & (F.col("departure_date") > F.col("admission_date"))).cast("bigint")
        .alias("n_overstays"),
    )
    rate = F.when(F.col("n_checked") > 0, F.col("n_overstays") / F.col("n_checked"))
    return out.withColumn("overstay_rate", rate)


def age_bands(facts: DataFrame) -> DataFrame:
    age = F.col("record_year") - F.col("birth_year")
    band = F.when((age >= 0) & (age <= 120), F.floor(age / 10).cast("int") * 10)
    return count_by(facts.withColumn("age_band", band), ["visa_category", "age_band"])


def visa_mode_cube(facts: DataFrame) -> DataFrame:
    cube = facts.cube("visa_category", "transportation_mode").agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.grouping("visa_category").alias("_gv"), F.grouping("transportation_mode").alias("_gm"))
    return cube.select("visa_category", "transportation_mode", (F.col("_gv") == 0).alias("by_visa"),
                       (F.col("_gm") == 0).alias("by_mode"), "n_arrivals")


def with_country_names(facts: DataFrame, countries: DataFrame) -> DataFrame:
    counts = count_by(facts, ["country_of_citizen_code"])
    names = countries.select(F.col("country_code").alias("country_of_citizen_code"),
                             F.col("country").alias("citizen_country"))
    return counts.join(names, "country_of_citizen_code", "left").select(
        "country_of_citizen_code", "citizen_country", "n_arrivals")


def with_monthly_temperature(facts: DataFrame, temperature: DataFrame) -> DataFrame:
    counts = count_by(facts.where(F.col("record_year").isNotNull() & F.col("record_month").isNotNull()),
                      ["port_city_id", "record_year", "record_month"])
    typical = (temperature.where(F.col("average_temp").isNotNull())
               .groupBy(F.col("city_id").alias("port_city_id"), F.month("record_date").alias("record_month"))
               .agg(F.avg("average_temp").alias("typical_temp")))
    return counts.join(typical, ["port_city_id", "record_month"], "left").select(
        "port_city_id", "record_year", "record_month", "n_arrivals", "typical_temp")


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Arrivals per port city and arrival month against the calendar month just before."""
    counts = count_by(facts.where(F.col("arrival_date").isNotNull())
                      .withColumn("month", F.trunc("arrival_date", "month")), ["port_city_id", "month"])
    previous = counts.select(F.col("port_city_id").alias("_pc"),
                             F.add_months("month", 1).alias("_next"),
                             F.col("n_arrivals").alias("_prev"))
    joined = counts.join(previous, (F.col("port_city_id") == F.col("_pc")) & (F.col("month") == F.col("_next")),
                         "left")
    prev = F.coalesce(F.col("_prev"), F.lit(0).cast("bigint"))
    return joined.select("port_city_id", "month", "n_arrivals", prev.alias("prev_arrivals"),
                         (F.col("n_arrivals") - prev).alias("change"))


def running_daily(facts: DataFrame) -> DataFrame:
    """Arrivals per port city and day with the running total since the city's first arrival.

    The window runs over one row per city and day (already aggregated), so even the busiest
    city is a few thousand rows in its task.
    """
    daily = count_by(facts.where(F.col("arrival_date").isNotNull()), ["port_city_id", "arrival_date"])
    order = Window.partitionBy("port_city_id").orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_arrivals", F.sum("n_arrivals").over(order))


def travellers_present(facts: DataFrame) -> DataFrame:
    """Per port city and day with an arrival or a departure, how many travellers are in the country at its end.

    Arrivals and departures are counted per day first, so the running totals only cover days, not travellers.
    Facts that leave before they arrive are left out. ``n_open`` are those present without a recorded departure.
    """
    kept = facts.where(F.col("arrival_date").isNotNull() & ~F.coalesce(F.col("departure_date") < F.col("arrival_date"), F.lit(False)))
    stays = kept.groupBy("port_city_id", "arrival_date", "departure_date").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    arrived = stays.select("port_city_id", F.col("arrival_date").alias("day"), F.col("n").alias("arrived"), none.alias("departed"),
                           F.when(F.col("departure_date").isNull(), F.col("n")).otherwise(none).alias("opened"))
    departed = stays.where(F.col("departure_date").isNotNull()).select(
        "port_city_id", F.col("departure_date").alias("day"), none.alias("arrived"), F.col("n").alias("departed"), none.alias("opened"))
    days = arrived.unionByName(departed).groupBy("port_city_id", "day").agg(
        F.sum("arrived").alias("n_arrived"), F.sum("departed").alias("n_departed"), F.sum("opened").alias("_opened"))
    so_far = Window.partitionBy("port_city_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("port_city_id", "day", "n_arrived", "n_departed", F.sum(F.col("n_arrived") - F.col("n_departed")).over(so_far).alias("n_present"),
                       F.sum("_opened").over(so_far).alias("n_open"))


def busiest_day(facts: DataFrame) -> DataFrame:
    daily = count_by(facts.where(F.col("arrival_date").isNotNull()), ["port_city_id", "arrival_date"])
    days = F.datediff(F.col("arrival_date"), F.lit("1970-01-01").cast("date"))
    best = daily.groupBy("port_city_id").agg(
        F.max(F.struct(F.col("n_arrivals"), (-days).alias("_neg"), F.col("arrival_date"))).alias("_best"))
    return best.select("port_city_id", F.col("_best.arrival_date").alias("arrival_date"),
                       F.col("_best.n_arrivals").alias("n_arrivals"))


def weekday_profile(facts: DataFrame) -> DataFrame:
    counts = count_by(facts.where(F.col("arrival_date").isNotNull())
                      .withColumn("weekday", iso_weekday(F.col("arrival_date"))), ["port_city_id", "weekday"])
    totals = counts.groupBy("port_city_id").agg(F.sum("n_arrivals").alias("_total"))
    return (counts.join(totals, "port_city_id")
            .select("port_city_id", "weekday", "n_arrivals", (F.col("n_arrivals") / F.col("_total")).alias("share")))


def returning_travellers(facts: DataFrame) -> DataFrame:
    known = facts.where(F.col("admission_number").isNotNull() & F.col("arrival_date").isNotNull())
    per = known.groupBy("admission_number").agg(
        F.count_distinct("arrival_date").alias("n_visits"),
        F.count_distinct("port_city_id").alias("n_ports"),
        F.min("arrival_date").alias("first_arrival"), F.max("arrival_date").alias("last_arrival"))
    return per.where(F.col("n_visits") >= 2)


def approx_travellers(facts: DataFrame, exact_below: int = 200) -> DataFrame:
    """Approximate distinct admission numbers per port city and record month.

    Each group gets a mergeable HyperLogLog sketch (``hll_sketch_agg``), accurate to about 1%.
    Groups whose estimate is small are then counted exactly: only their rows take part in that
    exact count, and an estimate below ``exact_below`` means few distinct values, so the exact
    step stays small however large the table grows.
    """
    keys = ["port_city_id", "record_year", "record_month"]
    sketched = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.hll_sketch_estimate(F.hll_sketch_agg("admission_number", 14)).alias("_estimate"))
    small = sketched.where(F.col("_estimate") < exact_below).select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    in_small = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        in_small = term if in_small is None else in_small & term
    small_rows = facts.join(small, in_small, "left_semi")
    exact = (small_rows.where(F.col("admission_number").isNotNull())
             .select(*keys, "admission_number").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact"))
             .withColumnsRenamed({k: f"_{k}" for k in keys}))
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_{k}"))
        cond = term if cond is None else cond & term
    joined = sketched.join(exact, cond, "left")
    value = F.when(F.col("_estimate") < exact_below, F.coalesce(F.col("_exact"), F.lit(0).cast("bigint")))
    return joined.select(*keys, "n_arrivals", value.otherwise(F.col("_estimate")).cast("bigint")
                         .alias("approx_travellers"))


def approx_stay_quantiles(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile stay per visa category (rank error about 1/accuracy)."""
    stay = _stay()
    stays = facts.where(stay.isNotNull() & (stay >= 0)).withColumn("_stay", stay)
    q = stays.groupBy("visa_category").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.percentile_approx("_stay", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("visa_category", "n_stays", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"))


#: What is told of published arrivals, in the order in which it is given up.
PUBLISHED_DETAILS = ["port_city_id", "month", "state_code", "birth_decade", "country_of_citizen_code"]


def anonymous_counts(facts: DataFrame, cities: DataFrame, work_dir: str, least: int = 10) -> DataFrame:
    """Arrival counts of groups of ``least`` or more travellers, in as much detail as that allows.

    Facts whose group is too small lose one detail and are grouped again, down to the citizenship alone; those still
    in a small group then are left out. Facts are first counted per traveller and details. ``work_dir`` is a new
    folder shared by all machines; it holds what is left after each level.
    """
    spark = facts.sparkSession
    states = cities.groupBy(F.col("city_id").alias("port_city_id")).agg(F.min("state_code").alias("state_code"))
    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("int")
    rest = (facts.where(F.col("admission_number").isNotNull()).join(states, "port_city_id", "left")
            .withColumns({"month": F.trunc("arrival_date", "month"), "birth_decade": decade})
            .groupBy(*PUBLISHED_DETAILS, "admission_number").agg(F.count(F.lit(1)).alias("n")))
    published = []
    for dropped in range(len(PUBLISHED_DETAILS)):
        rest.write.parquet(f"{work_dir}/level-{dropped + 1}")
        rest = spark.read.schema(rest.schema).parquet(f"{work_dir}/level-{dropped + 1}")
        told = PUBLISHED_DETAILS[dropped:]
        groups = rest.groupBy(*told).agg(F.count_distinct("admission_number").alias("n_travellers"), F.sum("n").alias("n_arrivals")).where(F.col("n_travellers") >= least)
        untold = {c: F.lit(None).cast(rest.schema[c].dataType) for c in PUBLISHED_DETAILS[:dropped]}
        published.append(groups.withColumns({"level": F.lit(dropped + 1), **untold})
                         .select("level", "port_city_id", "state_code", "month", "country_of_citizen_code", "birth_decade", "n_travellers", "n_arrivals"))
        seen = groups.select(*[F.col(c).alias(f"_{c}") for c in told])
        rest = rest.join(seen, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in told]), "left_anti")
    return reduce(DataFrame.unionByName, published)
