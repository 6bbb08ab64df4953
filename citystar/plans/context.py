"""Derived inputs of one raw landing root, each defined once per query run.

Properties are DataFrames. Most run when a query's result is used; the city dimension and the keys of re-delivered facts
are stored first, so that joins know their size. Queries over
stored facts use ``stored_arrivals`` and ``stored_temperature``: exactly the rows a complete
catch-up load over all landed folders stores.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from citystar.operators import apply_corrections
from citystar.plans import airports, cities, codes, immigration, temperature
from citystar.session import new_work_dir
from citystar.sources import RawInputs, schemas


class Inputs:
    def __init__(self, spark: SparkSession, root: str, raw: RawInputs | None = None):
        self.spark = spark
        self.raw = raw or RawInputs(spark, root)

    @cached_property
    def numbered_cities(self) -> DataFrame:
        return cities.numbered_cities(self.raw.demographics())

    @cached_property
    def enriched_cities(self) -> DataFrame:
        return cities.enrich_cities(self.numbered_cities, cities.station_points(self.raw.temperature_readings()))

    @cached_property
    def corrected_cities(self) -> DataFrame:
        corrected = apply_corrections(self.enriched_cities, self.raw.city_corrections(), ["city", "state"],
                                      ["latitude", "longitude"])
        return corrected.select(*schemas.DIMENSION_CITIES.names)

    @cached_property
    def city_dimension(self) -> DataFrame:
        """The corrected city dimension, stored once and read back.

        Like the stored warehouse dimension the fact loads read, the copy has a known file size,
        so joins against it are planned as broadcasts exactly when it is small enough
        (``spark.sql.autoBroadcastJoinThreshold``), and its lineage stays out of every fact query.
        """
        path = f"{new_work_dir(self.spark, 'inputs')}/dimension_cities"
        self.corrected_cities.write.parquet(path)
        return self.spark.read.schema(schemas.DIMENSION_CITIES).parquet(path)

    @cached_property
    def ports(self) -> DataFrame:
        return codes.port_dimension(self.raw.port_codes())

    @cached_property
    def race_facts(self) -> DataFrame:
        return cities.race_facts(self.raw.demographics(), self.numbered_cities)

    @cached_property
    def airport_facts(self) -> DataFrame:
        return airports.airport_facts(self.raw.airport_codes(), self.city_dimension)

    @cached_property
    def temperature_facts(self) -> DataFrame:
        return temperature.temperature_facts(self.raw.temperature_readings(), self.city_dimension)

    @cached_property
    def stored_temperature(self) -> DataFrame:
        return temperature.stored_temperature(self.raw.temperature_readings(), self.city_dimension)

    @cached_property
    def decoded_arrivals(self) -> DataFrame:
        return immigration.decode_arrivals(self.raw.immigration_records())

    def lookups(self):
        return self.raw.transport_modes(), self.raw.visa_types(), self.ports, self.city_dimension

    @cached_property
    def arrival_facts(self) -> DataFrame:
        return immigration.arrival_facts(self.decoded_arrivals, *self.lookups())

    @cached_property
    def resolved_arrivals(self) -> DataFrame:
        decoded = immigration.decode_arrivals(self.raw.immigration_records(), keep_raw=True)
        return immigration.resolve_arrivals(decoded, *self.lookups())

    @cached_property
    def stored_arrivals(self) -> DataFrame:
        return immigration.stored_arrivals(self.decoded_arrivals, *self.lookups())
