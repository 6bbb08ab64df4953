"""Airport facts: US airports whose municipality and state resolve to a dimension city."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.functions import haversine_km, pair_latitude, pair_longitude, state_from_region
from citystar.functions.coordinates import EARTH_RADIUS_KM
from citystar.operators import first_failing, matched_flag
from citystar.sources import schemas


def is_exactly(col: str, value: str):
    """``col = value``, with NULL counting as different."""
    return F.coalesce(F.col(col) == value, F.lit(False))


def parse_airports(airports: DataFrame) -> DataFrame:
    """Add the decoded ``state_code`` (from ``US-XX``) and the longitude-first coordinate pair."""
    return airports.withColumns({
        "state_code": state_from_region(F.col("region")),
        "longitude": pair_longitude(F.col("coordinate")),
        "latitude": pair_latitude(F.col("coordinate")),
    })


def airport_facts(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """US airports of every type joined to the city with the same name and state code (case-sensitive)."""
    us = parse_airports(airports.where(F.col("country") == "US"))
    city_keys = cities.select("city_id", "city", "state_code").distinct()
    return us.join(city_keys, ["city", "state_code"]).select(*schemas.FACT_AIRPORTS.names).distinct()


def airport_rejects(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct airport rows that give no fact, with the first reason they fail."""
    parsed = parse_airports(airports.distinct())
    flagged = matched_flag(parsed, cities, [(F.col("city"), "city"), (F.col("state_code"), "state_code")],
                           "_has_city")
    reason = first_failing([
        (~is_exactly("country", "US"), "not_us"),
        (F.col("state_code").isNull(), "no_state_code"),
        (~F.col("_has_city"), "no_city"),
    ])
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("airport_id", "country", "region", "city", "reason"))


def airports_by_state_and_type(airports: DataFrame) -> DataFrame:
    """US airports per decoded state code and type, and how many of them name a municipality."""
    us = parse_airports(airports.distinct().where(F.col("country") == "US"))
    return us.groupBy("state_code", "airport_type").agg(
        F.count_distinct("airport_id").alias("n_airports"),
        F.count_distinct(F.when(F.col("city").isNotNull(), F.col("airport_id"))).alias("n_with_city"),
    )


def airports_per_city_by_type(facts: DataFrame) -> DataFrame:
    """Distinct airports per dimension city and airport type."""
    return facts.groupBy("city_id", "airport_type").agg(F.count_distinct("airport_id").alias("n_airports"))


def with_nearest_cities(facts: DataFrame, airports: DataFrame, placed: DataFrame) -> DataFrame:
    """Airport facts plus a row for each airport of ``placed(airport_id, city_id, distance_km)``, marked as such."""
    columns = [c for c in schemas.FACT_AIRPORTS.names if c != "city_id"]
    located = parse_airports(airports.where(F.col("country") == "US")).select(*columns).distinct().join(placed, "airport_id")
    return (facts.select(*columns, "city_id", F.lit(False).alias("placed_by_distance"), F.lit(None).cast("double").alias("distance_km"))
            .unionByName(located.withColumn("placed_by_distance", F.lit(True))))


# Grid used to find nearby cities: cells of CELL_DEGREES in latitude and longitude.
CELL_DEGREES = 0.5
LON_CELLS = int(360 / CELL_DEGREES)


def _cell(value, origin: float):
    return F.floor((value + F.lit(origin)) / F.lit(CELL_DEGREES)).cast("int")


def cities_within(points: DataFrame, cities: DataFrame, max_km: float, point_id: str) -> DataFrame:
    """All ``(point_id, city_id, distance_km)`` with one of the city's points within ``max_km`` of the point.

    Cities sit in one grid cell each. Each point visits only the cells that overlap the
    bounding box of its search circle (latitude +-r, longitude +-asin(sin r / cos lat); every
    longitude near a pole), so the candidate join is an equi-join on the cell, never a cross
    join, and no candidate is dropped: the box contains the whole circle. A city with several
    points has a row for each of them.
    """
    radius = (max_km * 1.001) / EARTH_RADIUS_KM  # a hair wider than the circle
    radius_deg = math.degrees(radius)
    lat = F.col("latitude")
    lon = F.col("longitude")
    polar = F.abs(lat) + F.lit(radius_deg) >= F.lit(90.0)
    span = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(radius)) / F.cos(F.radians(lat)))))
    lon_lo = F.when(polar, F.lit(0)).otherwise(_cell(lon - span, 180.0))
    lon_hi = F.when(polar, F.lit(LON_CELLS - 1)).otherwise(_cell(lon + span, 180.0))
    probes = (points
              .withColumn("lat_cell", F.explode(F.sequence(_cell(lat - F.lit(radius_deg), 90.0),
                                                           _cell(lat + F.lit(radius_deg), 90.0))))
              .withColumn("lon_cell", F.explode(F.sequence(lon_lo, lon_hi)))
              .withColumn("lon_cell", F.pmod(F.col("lon_cell"), F.lit(LON_CELLS)))
              .select(point_id, F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"),
                      "lat_cell", "lon_cell").distinct())
    located = (cities.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("city_id", "latitude", "longitude").distinct()
               .withColumns({"lat_cell": _cell(F.col("latitude"), 90.0),
                             "lon_cell": F.pmod(_cell(F.col("longitude"), 180.0), F.lit(LON_CELLS))}))
    distance = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("latitude"), F.col("longitude"))
    return (probes.join(located, ["lat_cell", "lon_cell"]).select(point_id, "city_id", distance.alias("distance_km"))
            .where(F.col("distance_km") <= max_km))


def nearest_city(airports: DataFrame, cities: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Assign each airport ``(airport_id, latitude, longitude)`` its nearest city within ``max_km``, ties going to the smaller ``city_id``."""
    best = (cities_within(airports, cities, max_km, "airport_id")
            .groupBy("airport_id").agg(F.min(F.struct("distance_km", "city_id")).alias("best")))
    return best.select("airport_id", F.col("best.city_id").alias("city_id"),
                       F.col("best.distance_km").alias("distance_km"))
