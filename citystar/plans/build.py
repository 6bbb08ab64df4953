"""Storing the dimension and snapshot tables, with their read-back checks.

Each ``store_*`` step writes one table into a ``Warehouse``, reads it back and fails when it came
back empty (or with NULL ids for the city dimension). Keys that repeat are stored as a review
report under ``_reports/`` and returned; they never fail the step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from citystar.operators import check_not_empty, check_not_null, combine, gate, groups_with_more_than
from citystar.sources import Warehouse


def store_table(warehouse: Warehouse, name: str, rows: DataFrame, unique_key: list[str] | None = None,
                not_null: str | None = None, may_be_empty: bool = False) -> DataFrame | None:
    """Replace table ``name`` with ``rows``, read it back and gate on it.

    ``may_be_empty`` leaves the check for rows to the caller.
    """
    warehouse.replace(name, rows)
    if may_be_empty and not not_null and not unique_key:
        return None  # nothing to read back for
    stored = warehouse.read(name)
    checks = [] if may_be_empty else [check_not_empty(stored, name)]
    if not_null:
        checks.append(check_not_null(stored, not_null, name))
    if checks:
        gate(combine(*checks))
    if unique_key:
        repeated = groups_with_more_than(stored, unique_key, 1)
        return warehouse.replace_side(f"_reports/{name}_repeated_{'_'.join(unique_key)}.parquet", repeated)
    return None


def store_city_dimension(warehouse: Warehouse, dimension: DataFrame, may_be_empty: bool = False) -> DataFrame:
    """Store the city dimension partitioned by state code; report city ids on several rows."""
    return store_table(warehouse, "dimension_cities", dimension, ["city_id"], not_null="city_id", may_be_empty=may_be_empty)


def store_code_tables(warehouse: Warehouse, ports: DataFrame, countries: DataFrame, visas: DataFrame,
                      modes: DataFrame, may_be_empty: bool = False) -> dict[str, DataFrame | None]:
    return {
        "port_code": store_table(warehouse, "port_code", ports, ["port_id"], may_be_empty=may_be_empty),
        "dimension_countries": store_table(warehouse, "dimension_countries", countries, ["country_code"], may_be_empty=may_be_empty),
        "visa_type": store_table(warehouse, "visa_type", visas, may_be_empty=may_be_empty),
        "transportation_mode": store_table(warehouse, "transportation_mode", modes, may_be_empty=may_be_empty),
    }
