"""Declared schemas of the raw inputs and of the stored warehouse tables.

Every column is nullable. Raw schemas bind the landed files by name; warehouse schemas fix
the column order and types that readers get back, partition columns included.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    """Build a nullable StructType from 'name type, name type' text."""
    types = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "date": DateType(),
        "boolean": BooleanType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# Raw inputs, as landed.
DEMOGRAPHICS = _schema(
    "city string, state string, median_age double, male_population int, female_population int, "
    "total_population int, veteran_number int, foreign_born int, household_size double, "
    "state_code string, race string, population_by_race int"
)
TEMPERATURE_READINGS = _schema(
    "record_date date, average_temp double, uncertainty double, city string, country string, "
    "latitude string, longitude string, batch_path string"
)
AIRPORT_CODES = _schema(
    "airport_id string, airport_type string, airport_name string, elevation_in_ft double, "
    "continent string, country string, region string, city string, gps_code string, "
    "iata_code string, local_code string, coordinate string"
)
PORT_CODES = _schema("port_id string, port string")
COUNTRY_CODES = _schema("country_code int, country string")
VISA_TYPES = _schema("visa_id int, visa_type string")
TRANSPORT_MODES = _schema("mode_id int, mode string")
STATE_CODES = _schema("state_code string, state string")
CITY_CORRECTIONS = _schema("city string, state string, latitude double, longitude double")
IMMIGRATION_RECORDS = _schema(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94visa double, "
    "dtadfile string, visapost string, occup string, entdepa string, entdepd string, "
    "entdepu string, matflag string, biryear double, dtaddto string, insnum string, "
    "airline string, admnum double, fltno string, visatype string, batch_path string"
)

RAW = {
    "demographics": DEMOGRAPHICS,
    "temperature_readings": TEMPERATURE_READINGS,
    "airport_codes": AIRPORT_CODES,
    "port_codes": PORT_CODES,
    "country_codes": COUNTRY_CODES,
    "visa_types": VISA_TYPES,
    "transport_modes": TRANSPORT_MODES,
    "state_codes": STATE_CODES,
    "city_corrections": CITY_CORRECTIONS,
    "immigration_records": IMMIGRATION_RECORDS,
}

# Stored warehouse tables.
DIMENSION_CITIES = _schema(
    "city_id bigint, city string, state_code string, state string, latitude double, "
    "longitude double, median_age double, male_population int, female_population int, "
    "total_population int, veteran_number int, foreign_born int, household_size double"
)
FACT_RACES = _schema("record_id bigint, city_id bigint, race string, population int")
FACT_AIRPORTS = _schema(
    "airport_id string, airport_type string, airport_name string, elevation_in_ft double, "
    "gps_code string, iata_code string, local_code string, latitude double, longitude double, "
    "city_id bigint"
)
FACT_TEMPERATURE = _schema(
    "record_id string, city_id bigint, record_date date, average_temp double, uncertainty double"
)
FACT_IMMIGRATION = _schema(
    "record_id string, original_id bigint, record_date date, record_year int, record_month int, "
    "ins_num string, admission_number bigint, admission_date date, "
    "country_of_citizen_code int, country_of_resident_code int, port_city_id bigint, "
    "transportation_mode string, visa_category string, visa_type string, visa_post string, "
    "birth_year int, arrival_date date, arrival_flag string, occupation string, "
    "flight_number string, airline string, departure_date date, departure_flag string, "
    "update_flag string, match_flag string"
)
PORT_DIMENSION = _schema("port_id string, port_name string, region_code string")

CITY_HISTORY = _schema(
    "city_id bigint, city string, state_code string, state string, median_age double, male_population int, "
    "female_population int, total_population int, veteran_number int, foreign_born int, household_size double, "
    "valid_from date, valid_to date"
)

# City rows: one per distinct set of city-level measures.
CITY_COLUMNS = [
    "city", "state_code", "state", "median_age", "male_population", "female_population",
    "total_population", "veteran_number", "foreign_born", "household_size",
]

# Quality report rows, shared by every check.
QUALITY_REPORT = _schema("check string, table_name string, observed bigint, passed boolean")
