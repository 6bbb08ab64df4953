"""Temperature facts and the analyses over them.

US readings join the city dimension on the upper-cased name and the exact decoded coordinates;
a point shared by two same-named cities gives a fact for each. The daily catch-up load stores a
fact unless its record id was stored from an earlier landing folder, which, over all landed
folders at once, keeps exactly the facts from each record id's earliest folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.functions import folder_date, latitude_from_text, longitude_from_text, md5_key
from citystar.operators import first_failing, first_landing, matched_flag
from citystar.plans.airports import cities_within, is_exactly
from citystar.sources import schemas


def clean_coordinates(readings: DataFrame) -> DataFrame:
    """Every reading with its hemisphere-suffixed coordinates decoded to signed degrees."""
    return readings.withColumns({
        "numeric_lat": latitude_from_text(F.col("latitude")),
        "numeric_long": longitude_from_text(F.col("longitude")),
    })


def _city_points(cities: DataFrame) -> DataFrame:
    return cities.select("city_id", F.upper("city").alias("_city_up"),
                         F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")).distinct()


def temperature_facts(readings: DataFrame, cities: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """US readings matched to cities by upper-cased name and exact coordinates.

    ``keep`` names extra reading columns to carry along (such as ``batch_path``).
    """
    us = clean_coordinates(readings.where(F.col("country") == "United States"))
    points = _city_points(cities)
    joined = us.join(points, (F.upper(us["city"]) == points["_city_up"])
                     & (us["numeric_lat"] == points["_lat"]) & (us["numeric_long"] == points["_lon"]))
    facts = joined.withColumn("record_id", md5_key(F.col("city_id"), F.col("record_date")))
    return facts.select(*schemas.FACT_TEMPERATURE.names, *(keep or []))


def temperature_rejects(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Readings that give no fact, with the first reason they fail."""
    decoded = clean_coordinates(readings).withColumn("_up", F.upper("city"))
    flagged = matched_flag(decoded, cities.select(F.upper("city").alias("up"), "latitude", "longitude"),
                           [(F.col("_up"), "up"), (F.col("numeric_lat"), "latitude"),
                            (F.col("numeric_long"), "longitude")], "_has_city")
    reason = first_failing([
        (~is_exactly("country", "United States"), "not_us"),
        (F.col("numeric_lat").isNull() | F.col("numeric_long").isNull(), "bad_coordinates"),
        (~F.col("_has_city"), "no_city"),
    ])
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("city", "country", "latitude", "longitude", "record_date", "batch_path", "reason"))


def stored_temperature(readings: DataFrame, cities: DataFrame, with_folder: bool = False) -> DataFrame:
    """The temperature facts a complete catch-up over every landed folder stores."""
    facts = (temperature_facts(readings, cities, keep=["batch_path"])
             .withColumn("folder_date", folder_date(F.col("batch_path"))).drop("batch_path"))
    stored = first_landing(facts)
    return stored if with_folder else stored.drop("folder_date")


# ---- analyses over stored temperature facts -------------------------------------------------

def monthly_city_temperature(facts: DataFrame) -> DataFrame:
    return facts.groupBy("city_id", "record_date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("average_temp").isNull()).cast("bigint").alias("n_null"),
        F.avg("average_temp").alias("avg_temp"),
    )


def _calendar_month_means(facts: DataFrame, name: str) -> DataFrame:
    return (facts.where(F.col("average_temp").isNotNull())
            .groupBy("city_id", F.month("record_date").alias("_month"))
            .agg(F.avg("average_temp").alias(name)))


def temperature_anomalies(facts: DataFrame) -> DataFrame:
    """Each city month's mean against the city's long-run mean for that calendar month."""
    known = facts.where(F.col("average_temp").isNotNull())
    months = (known.groupBy("city_id", "record_date").agg(F.avg("average_temp").alias("month_avg"))
              .withColumn("_month", F.month("record_date")))
    climate = _calendar_month_means(facts, "climate_avg")
    return (months.join(climate, ["city_id", "_month"])
            .select("city_id", "record_date", "month_avg", "climate_avg",
                    (F.col("month_avg") - F.col("climate_avg")).alias("anomaly")))


def temperature_trend(facts: DataFrame, min_points: int = 24) -> DataFrame:
    """Least-squares warming or cooling per decade, from every reading of each city."""
    years = F.datediff(F.col("record_date"), F.lit("1900-01-01").cast("date")) / F.lit(365.25)
    fitted = (facts.where(F.col("average_temp").isNotNull()).withColumn("_x", years)
              .groupBy("city_id").agg(F.count(F.lit(1)).alias("n_points"),
                                      F.regr_slope(F.col("average_temp"), F.col("_x")).alias("_slope"),
                                      F.var_pop("_x").alias("_var")))
    return (fitted.where((F.col("n_points") >= min_points) & (F.col("_var") > 0) & F.col("_slope").isNotNull())
            .select("city_id", "n_points", (F.col("_slope") * 10).alias("slope_per_decade")))


def temperature_coverage(facts: DataFrame) -> DataFrame:
    """First and last month, months with data and missing months in between, per city."""
    known = facts.where(F.col("average_temp").isNotNull())
    per_city = known.groupBy("city_id").agg(
        F.min("record_date").alias("first_month"), F.max("record_date").alias("last_month"),
        F.count_distinct("record_date").alias("n_months"),
        F.count_distinct(F.trunc("record_date", "month")).alias("_n_calendar"),
    )
    span = (F.months_between(F.trunc("last_month", "month"), F.trunc("first_month", "month")).cast("bigint")
            + F.lit(1))
    return per_city.select("city_id", "first_month", "last_month", "n_months",
                           (span - F.col("_n_calendar")).alias("n_gap_months"))


def temperature_extremes(facts: DataFrame) -> DataFrame:
    """Warmest and coldest month per city; ties go to the earliest month."""
    months = (facts.where(F.col("average_temp").isNotNull())
              .groupBy("city_id", "record_date").agg(F.avg("average_temp").alias("month_avg"))
              .withColumn("_day", F.datediff(F.col("record_date"), F.lit("1970-01-01").cast("date"))))
    best = months.groupBy("city_id").agg(
        F.max(F.struct(F.col("month_avg"), (-F.col("_day")).alias("_neg"), F.col("record_date"))).alias("_warm"),
        F.min(F.struct(F.col("month_avg"), F.col("_day"), F.col("record_date"))).alias("_cold"),
    )
    return best.select("city_id", F.col("_warm.record_date").alias("warmest_month"),
                       F.col("_warm.month_avg").alias("warmest_temp"),
                       F.col("_cold.record_date").alias("coldest_month"),
                       F.col("_cold.month_avg").alias("coldest_temp"))


def fill_missing(facts: DataFrame) -> DataFrame:
    """Fill missing temperatures with the city's mean for the same calendar month."""
    climate = _calendar_month_means(facts, "_climate")
    joined = facts.withColumn("_month", F.month("record_date")).join(climate, ["city_id", "_month"], "left")
    filled = F.coalesce(F.col("average_temp"), F.col("_climate"))
    return joined.select("record_id", "city_id", "record_date", "average_temp",
                         filled.alias("filled_temp"),
                         (F.col("average_temp").isNull() & filled.isNotNull()).alias("filled"))


def city_positions(cities: DataFrame, airport_facts: DataFrame) -> DataFrame:
    """``(city_id, latitude, longitude)``: the city's own points or, where it has none, those of its airports."""
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    own, of_airports = (rows.where(known).select("city_id", "latitude", "longitude").distinct() for rows in (cities, airport_facts))
    return own.unionByName(of_airports.join(own.select("city_id").distinct(), "city_id", "left_anti"))


def complete_series(readings: DataFrame, positions: DataFrame, max_km: float = 150.0) -> DataFrame:
    """Each city's monthly temperature from the nearest US station within ``max_km`` that has one for the month.

    Readings are averaged per station and month before they meet the cities. Ties go to the smaller latitude,
    then longitude.
    """
    landed_once = readings.where(F.col("country") == "United States").drop("batch_path").distinct()
    months = (clean_coordinates(landed_once).where(F.col("numeric_lat").isNotNull() & F.col("numeric_long").isNotNull())
              .groupBy(F.struct(F.col("numeric_lat").alias("latitude"), F.col("numeric_long").alias("longitude")).alias("station"), "record_date")
              .agg(F.avg("average_temp").alias("average_temp")).where(F.col("average_temp").isNotNull()))
    stations = months.select("station").distinct().select("station", "station.latitude", "station.longitude")
    near = cities_within(stations, positions, max_km, "station").groupBy("city_id", "station").agg(F.min("distance_km").alias("distance_km"))
    best = near.join(months, "station").groupBy("city_id", "record_date").agg(F.min(F.struct("distance_km", "station", "average_temp")).alias("best"))
    return best.select("city_id", "record_date", "best.average_temp", "best.distance_km")
