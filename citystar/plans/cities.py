"""The shared city dimension and the race facts.

City rows are the distinct sets of city-level measures in the demographics file. Each gets a
surrogate ``city_id``: its running position in ``(state, city)`` order, where rows tied on the key
(one city with two disagreeing measure sets) share the highest position. Coordinates come from US
temperature stations recorded under the same name, then hand corrections keyed by
``(city, state)`` overwrite them - with NULL too, when a name cannot be placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.functions import haversine_km, latitude_from_text, longitude_from_text
from citystar.operators import (
    apply_corrections,
    assign_positions,
    attach_by_name,
    connected_components,
    extend_positions,
    shared_points,
)
from citystar.sources import schemas

CITY_KEY = ["state", "city"]


def city_rows(demographics: DataFrame) -> DataFrame:
    """Distinct city rows; exact repeats count once."""
    return demographics.select(*schemas.CITY_COLUMNS).distinct()


def numbered_cities(demographics: DataFrame) -> DataFrame:
    """City rows with ``city_id`` = running position in ``(state, city)`` order."""
    numbered = assign_positions(city_rows(demographics), CITY_KEY, "city_id")
    return numbered.select("city_id", *schemas.CITY_COLUMNS)


def station_points(readings: DataFrame) -> DataFrame:
    """Distinct ``(city, latitude, longitude)`` of US stations, decoded; NULL points included."""
    return (readings.where(F.col("country") == "United States")
            .select("city", latitude_from_text(F.col("latitude")).alias("latitude"),
                    longitude_from_text(F.col("longitude")).alias("longitude"))
            .distinct())


def enrich_cities(numbered: DataFrame, points: DataFrame) -> DataFrame:
    """Pair each numbered city with every US station point of the same name (no state check)."""
    enriched = attach_by_name(numbered, points, "city", ["latitude", "longitude"])
    return enriched.select(*schemas.DIMENSION_CITIES.names)


def city_dimension(demographics: DataFrame, readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """The 13-column city dimension after corrections; ``city_id`` repeats when a city keeps several points."""
    enriched = enrich_cities(numbered_cities(demographics), station_points(readings))
    corrected = apply_corrections(enriched, corrections, ["city", "state"], ["latitude", "longitude"])
    return corrected.select(*schemas.DIMENSION_CITIES.names)


def race_facts(demographics: DataFrame, numbered: DataFrame) -> DataFrame:
    """Population per city and race, numbered in ``(state, city, race)`` order before the city join."""
    races = demographics.select("city", "state", "race", "population_by_race").distinct()
    ids = assign_positions(races, ["state", "city", "race"], "record_id")
    city_keys = numbered.select("city_id", "city", "state").distinct()
    return (ids.join(city_keys, ["city", "state"])
            .select("record_id", "city_id", "race", F.col("population_by_race").alias("population")))


def ambiguous_coordinates(enriched: DataFrame) -> DataFrame:
    """Names and points shared by more than one enriched city row, for review before corrections."""
    return shared_points(enriched, "city", "latitude", "longitude")


def conflicting_measures(demographics: DataFrame) -> DataFrame:
    """``(city, state)`` groups whose rows carry more than one version of the city-level measures."""
    measure_cols = [c for c in schemas.CITY_COLUMNS if c not in ("city", "state")]
    versions = (demographics.select("city", "state", *measure_cols).distinct()
                .groupBy("city", "state").agg(F.count(F.lit(1)).alias("n_versions"))
                .where(F.col("n_versions") > 1)
                .withColumnsRenamed({"city": "_city", "state": "_state"}))
    rows = demographics.groupBy("city", "state").agg(F.count(F.lit(1)).alias("n_rows"))
    key = F.col("city").eqNullSafe(F.col("_city")) & F.col("state").eqNullSafe(F.col("_state"))
    return rows.join(versions, key).select("city", "state", "n_versions", "n_rows")


def extend_city_ids(old_dimension: DataFrame, demographics: DataFrame) -> DataFrame:
    """Number the city rows so keys already in ``old_dimension`` keep their ids; new keys follow."""
    rows = city_rows(demographics)
    return extend_positions(old_dimension, rows, CITY_KEY, "city_id").select("city_id", *schemas.CITY_COLUMNS)


def city_clusters(enriched: DataFrame) -> DataFrame:
    """Connected groups of cities linked through shared station points.

    Each point links every city recorded at it to the smallest such city (a star, not all pairs),
    which keeps the same connectivity with one edge per city and point.
    """
    located = (enriched.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("city_id", "latitude", "longitude").distinct())
    hubs = located.groupBy("latitude", "longitude").agg(F.min("city_id").alias("hub"))
    edges = (located.join(hubs, ["latitude", "longitude"])
             .select(F.col("city_id").alias("u"), F.col("hub").alias("v")))
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .select(F.col("node").alias("city_id"), F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))


def correction_candidates(enriched: DataFrame, airports: DataFrame, max_km: float = 150.0) -> DataFrame:
    """For each city of an ambiguous cluster, its station nearest to one of its own airports.

    A cluster is ambiguous when it has several cities or several points. Both coordinates are NULL
    when the city has no located airport or none within ``max_km``: then no station fits.
    """
    stations = (enriched.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                .select("city_id", "city", "state", "latitude", "longitude").distinct())
    clustered = stations.join(city_clusters(enriched).select("city_id", "cluster_id"), "city_id")
    ambiguous = (clustered.groupBy("cluster_id").agg(F.min("city_id").alias("a"), F.max("city_id").alias("b"),
                                                     F.min(F.struct("latitude", "longitude")).alias("p"), F.max(F.struct("latitude", "longitude")).alias("q"))
                 .where((F.col("a") < F.col("b")) | (F.col("p") < F.col("q"))).select("cluster_id"))
    fields = (airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("city_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")).distinct())
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    nearest = (clustered.join(ambiguous, "cluster_id").join(fields, "city_id", "left").groupBy("cluster_id", "city_id")
               .agg(F.min("city").alias("city"), F.min("state").alias("state"),
                    F.min(F.when(distance.isNotNull(), F.struct(distance.alias("km"), "latitude", "longitude"))).alias("best")))
    fits = F.col("best.km") <= max_km
    return nearest.select("cluster_id", "city_id", "city", "state", F.when(fits, F.col("best.latitude")).alias("latitude"),
                          F.when(fits, F.col("best.longitude")).alias("longitude"), F.col("best.km").alias("distance_km"))
