"""DuckDB SQL stating what each query returns, over the raw tables registered as views.

These are independent restatements that the tests compare the Spark queries with.
Every oracle starts from one chain of common table expressions (the city dimension, the port
dimension, the facts and the stored facts), and DuckDB evaluates only the parts a query uses.
"""

from __future__ import annotations

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Unicode white space, as stripped from labels and codes.
_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _dec(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{_NUMBER}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def _hemi(x: str, pos: str, neg: str) -> str:
    head = f"left({x}, length({x}) - 1)"
    return (f"(CASE WHEN right({x}, 1) = '{pos}' THEN {_dec(head)} "
            f"WHEN right({x}, 1) = '{neg}' THEN -{_dec(head)} END)")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _piece(x: str, sep: str, i: int) -> str:
    return f"string_split({x}, '{sep}')[{i + 1}]"


def _int(x: str, kind: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc({x}) AS {kind})"


def _compact(x: str, fmt: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END)"


def _days(x: str) -> str:
    return f"(DATE '1960-01-01' + {_int(x)})"


def _folder(x: str) -> str:
    parts = [_piece(x, "/", i) for i in range(3)]
    ok = " AND ".join(f"regexp_full_match({p}, '[0-9]+')" for p in parts)
    ymd = ", ".join(f"TRY_CAST({p} AS INTEGER)" for p in parts)
    return f"(CASE WHEN {ok} THEN TRY_CAST(printf('%04d-%02d-%02d', {ymd}) AS DATE) END)"


LAT = _hemi("latitude", "N", "S")
LON = _hemi("longitude", "E", "W")

CITY_MEASURES = ("median_age, male_population, female_population, total_population, veteran_number, "
                 "foreign_born, household_size")

BASE = f"""
WITH RECURSIVE
city_rows AS (
  SELECT DISTINCT city, state_code, state, {CITY_MEASURES} FROM demographics),
numbered_cities AS (
  SELECT count(*) OVER (ORDER BY state ASC NULLS FIRST, city ASC NULLS FIRST) AS city_id,
         city, state_code, state, {CITY_MEASURES}
  FROM city_rows),
station_points AS (
  SELECT DISTINCT city, {LAT} AS latitude, {LON} AS longitude
  FROM temperature_readings WHERE country = 'United States'),
enriched_cities AS (
  SELECT DISTINCT n.city_id, n.city, n.state_code, n.state, p.latitude, p.longitude,
         n.median_age, n.male_population, n.female_population, n.total_population,
         n.veteran_number, n.foreign_born, n.household_size
  FROM numbered_cities n LEFT JOIN station_points p ON n.city = p.city),
fixes AS (SELECT DISTINCT city, state, latitude, longitude FROM city_corrections),
cities AS (
  SELECT DISTINCT e.city_id, e.city, e.state_code, e.state,
         CASE WHEN f.city IS NOT NULL THEN f.latitude ELSE e.latitude END AS latitude,
         CASE WHEN f.city IS NOT NULL THEN f.longitude ELSE e.longitude END AS longitude,
         e.median_age, e.male_population, e.female_population, e.total_population,
         e.veteran_number, e.foreign_born, e.household_size
  FROM enriched_cities e LEFT JOIN fixes f ON e.city = f.city AND e.state = f.state),
race_ids AS (
  SELECT count(*) OVER (ORDER BY state ASC NULLS FIRST, city ASC NULLS FIRST, race ASC NULLS FIRST) AS record_id,
         city, state, race, population_by_race
  FROM (SELECT DISTINCT city, state, race, population_by_race FROM demographics)),
races AS (
  SELECT r.record_id, c.city_id, r.race, r.population_by_race AS population
  FROM race_ids r JOIN (SELECT DISTINCT city_id, city, state FROM numbered_cities) c
    ON r.city = c.city AND r.state = c.state),
ports AS (
  SELECT port_id, {_strip(_piece('port', ',', 0))} AS port_name, {_strip(_piece('port', ',', 1))} AS region_code
  FROM port_codes),
airports_parsed AS (
  SELECT *, {_strip(_piece('region', '-', 1))} AS state_code,
         {_dec(_piece('coordinate', ',', 0))} AS longitude, {_dec(_piece('coordinate', ',', 1))} AS latitude
  FROM airport_codes),
airport_facts AS (
  SELECT DISTINCT a.airport_id, a.airport_type, a.airport_name, a.elevation_in_ft, a.gps_code, a.iata_code,
         a.local_code, a.latitude, a.longitude, c.city_id
  FROM airports_parsed a JOIN (SELECT DISTINCT city_id, city, state_code FROM cities) c
    ON a.city = c.city AND a.state_code = c.state_code
  WHERE a.country = 'US'),
decoded_raw AS (
  SELECT {_int('cicid', 'BIGINT')} AS original_id,
         {_compact('dtadfile', '%Y%m%d')} AS record_date,
         {_int('i94yr')} AS record_year, {_int('i94mon')} AS record_month,
         insnum AS ins_num, {_int('admnum', 'BIGINT')} AS admission_number,
         {_compact('dtaddto', '%m%d%Y')} AS admission_date,
         {_int('i94cit')} AS country_of_citizen_code, {_int('i94res')} AS country_of_resident_code,
         i94port AS port_id, upper(i94addr) AS address_state,
         {_int('i94mode')} AS mode_id, {_int('i94visa')} AS visa_id,
         visatype AS visa_type, visapost AS visa_post, {_int('biryear')} AS birth_year,
         {_days('arrdate')} AS arrival_date, entdepa AS arrival_flag, occup AS occupation,
         fltno AS flight_number, airline, {_days('depdate')} AS departure_date,
         entdepd AS departure_flag, entdepu AS update_flag, matflag AS match_flag, batch_path,
         cicid AS raw_cicid, i94port AS raw_i94port, i94addr AS raw_i94addr, dtaddto AS raw_dtaddto
  FROM immigration_records),
decoded AS (
  SELECT md5(CAST(record_date AS VARCHAR) || CAST(original_id AS VARCHAR)) AS record_id, *
  FROM decoded_raw),
city_lookup AS (
  SELECT DISTINCT city_id, upper(city) AS up_city, upper(state_code) AS up_state FROM cities),
arrival_facts_all AS (
  SELECT d.record_id, d.original_id, d.record_date, d.record_year, d.record_month, d.ins_num,
         d.admission_number, d.admission_date, d.country_of_citizen_code, d.country_of_resident_code,
         c.city_id AS port_city_id, m.mode AS transportation_mode, v.visa_type AS visa_category,
         d.visa_type, d.visa_post, d.birth_year, d.arrival_date, d.arrival_flag, d.occupation,
         d.flight_number, d.airline, d.departure_date, d.departure_flag, d.update_flag, d.match_flag,
         d.batch_path
  FROM decoded d
  JOIN transport_modes m ON d.mode_id = m.mode_id
  JOIN visa_types v ON d.visa_id = v.visa_id
  JOIN ports p ON d.port_id = p.port_id
  JOIN city_lookup c ON c.up_city = upper(p.port_name) AND c.up_state = d.address_state),
arrival_keyed AS (
  SELECT *, {_folder('batch_path')} AS folder_date FROM arrival_facts_all WHERE record_id IS NOT NULL),
stored_arrivals AS (
  SELECT k.* FROM arrival_keyed k
  JOIN (SELECT record_id, min(folder_date) AS first_folder FROM arrival_keyed
        WHERE folder_date IS NOT NULL GROUP BY record_id) e
    ON k.record_id = e.record_id AND k.folder_date = e.first_folder),
temperature_facts_all AS (
  SELECT md5(CAST(c.city_id AS VARCHAR) || CAST(t.record_date AS VARCHAR)) AS record_id, c.city_id,
         t.record_date, t.average_temp, t.uncertainty, t.batch_path
  FROM temperature_readings t
  JOIN (SELECT DISTINCT city_id, upper(city) AS up_city, latitude, longitude FROM cities) c
    ON upper(t.city) = c.up_city AND {LAT.replace('latitude', 't.latitude')} = c.latitude
   AND {LON.replace('longitude', 't.longitude')} = c.longitude
  WHERE t.country = 'United States'),
temperature_keyed AS (
  SELECT *, {_folder('batch_path')} AS folder_date FROM temperature_facts_all),
stored_temperature AS (
  SELECT k.* FROM temperature_keyed k
  LEFT JOIN (SELECT record_id, min(folder_date) AS first_folder FROM temperature_keyed
             WHERE folder_date IS NOT NULL AND record_id IS NOT NULL GROUP BY record_id) e
    ON k.record_id = e.record_id
  WHERE k.folder_date IS NOT NULL AND (k.record_id IS NULL OR k.folder_date = e.first_folder)),
arrival_reject_rows AS (
  SELECT raw_cicid AS cicid, batch_path, raw_i94port AS i94port, raw_i94addr AS i94addr,
         CASE WHEN NOT EXISTS (SELECT 1 FROM transport_modes m WHERE m.mode_id = d.mode_id) THEN 'no_mode'
              WHEN NOT EXISTS (SELECT 1 FROM visa_types v WHERE v.visa_id = d.visa_id) THEN 'no_visa'
              WHEN NOT EXISTS (SELECT 1 FROM ports p WHERE p.port_id = d.port_id) THEN 'no_port'
              ELSE 'no_city' END AS reason
  FROM decoded d
  WHERE NOT EXISTS (SELECT 1 FROM transport_modes m, visa_types v, ports p, city_lookup c
                    WHERE m.mode_id = d.mode_id AND v.visa_id = d.visa_id AND p.port_id = d.port_id
                      AND c.up_city = upper(p.port_name) AND c.up_state = d.address_state)),
airport_reject_rows AS (
  SELECT airport_id, country, region, city,
         CASE WHEN country IS DISTINCT FROM 'US' THEN 'not_us' WHEN state_code IS NULL THEN 'no_state_code'
              ELSE 'no_city' END AS reason
  FROM (SELECT DISTINCT * FROM airports_parsed) a
  WHERE country IS DISTINCT FROM 'US' OR state_code IS NULL
     OR NOT EXISTS (SELECT 1 FROM cities c WHERE c.city = a.city AND c.state_code = a.state_code))
"""

ARRIVAL_COLUMNS = (
    "record_id, original_id, record_date, record_year, record_month, ins_num, admission_number, "
    "admission_date, country_of_citizen_code, country_of_resident_code, port_city_id, transportation_mode, "
    "visa_category, visa_type, visa_post, birth_year, arrival_date, arrival_flag, occupation, flight_number, "
    "airline, departure_date, departure_flag, update_flag, match_flag"
)

CITY_COLUMNS13 = ("city_id, city, state_code, state, latitude, longitude, median_age, male_population, "
                  "female_population, total_population, veteran_number, foreign_born, household_size")


# Raw tables and their columns, in declared order.
_RAW_COLUMNS = {
    "demographics": ["city", "state", "median_age", "male_population", "female_population", "total_population",
                     "veteran_number", "foreign_born", "household_size", "state_code", "race", "population_by_race"],
    "temperature_readings": ["record_date", "average_temp", "uncertainty", "city", "country", "latitude",
                             "longitude", "batch_path"],
    "airport_codes": ["airport_id", "airport_type", "airport_name", "elevation_in_ft", "continent", "country",
                      "region", "city", "gps_code", "iata_code", "local_code", "coordinate"],
    "port_codes": ["port_id", "port"],
    "country_codes": ["country_code", "country"],
    "visa_types": ["visa_id", "visa_type"],
    "transport_modes": ["mode_id", "mode"],
    "state_codes": ["state_code", "state"],
    "city_corrections": ["city", "state", "latitude", "longitude"],
    "immigration_records": ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode",
                            "i94addr", "depdate", "i94visa", "dtadfile", "visapost", "occup", "entdepa", "entdepd",
                            "entdepu", "matflag", "biryear", "dtaddto", "insnum", "airline", "admnum", "fltno",
                            "visatype", "batch_path"],
}


def _q(body: str) -> str:
    return BASE + body


_NEAREST = (
        ", unplaced AS (SELECT DISTINCT airport_id, latitude, longitude FROM airports_parsed WHERE airport_id IN "
        "(SELECT airport_id FROM airport_reject_rows WHERE reason = 'no_city') AND latitude IS NOT NULL "
        "AND longitude IS NOT NULL), "
        "pts AS (SELECT DISTINCT city_id, latitude, longitude FROM cities WHERE latitude IS NOT NULL "
        "AND longitude IS NOT NULL), "
        "d AS (SELECT u.airport_id, p.city_id, 2 * 6371.0 * asin(sqrt(pow(sin(radians(p.latitude - u.latitude) / 2), 2) "
        "+ cos(radians(u.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - u.longitude) / 2), 2))) "
        "AS distance_km FROM unplaced u CROSS JOIN pts p), "
        "placed AS (SELECT airport_id, city_id, distance_km FROM (SELECT *, row_number() OVER (PARTITION BY airport_id "
        "ORDER BY distance_km, city_id) AS r FROM d WHERE distance_km <= 50.0) WHERE r = 1) ")

def _published() -> str:
    """Groups of ten travellers at each level, from the facts that no earlier level published."""
    details = ["port_city_id", "month", "state_code", "birth_decade", "country_of_citizen_code"]
    steps = [", left1 AS MATERIALIZED (SELECT a.port_city_id, CAST(date_trunc('month', arrival_date) AS DATE) AS month, s.state_code, "
             "CAST(floor(birth_year / 10.0) * 10 AS INTEGER) AS birth_decade, country_of_citizen_code, admission_number FROM stored_arrivals a "
             "LEFT JOIN (SELECT city_id, min(state_code) AS state_code FROM cities GROUP BY 1) s ON a.port_city_id = s.city_id "
             "WHERE admission_number IS NOT NULL)"]
    for level in range(1, 6):
        told = details[level - 1:]
        same = " AND ".join(f"g.{c} IS NOT DISTINCT FROM l.{c}" for c in told)
        steps.append(f"groups{level} AS MATERIALIZED (SELECT {', '.join(told)}, count(DISTINCT admission_number) AS n_travellers, count(*) AS n_arrivals "
                     f"FROM left{level} GROUP BY {', '.join(told)} HAVING count(DISTINCT admission_number) >= 10)")
        steps.append(f"left{level + 1} AS MATERIALIZED (SELECT * FROM left{level} l WHERE NOT EXISTS (SELECT 1 FROM groups{level} g WHERE {same}))")
    shown = ["port_city_id", "state_code", "month", "country_of_citizen_code", "birth_decade"]
    return ", ".join(steps) + " " + " UNION ALL ".join(
        f"SELECT {level} AS level, {', '.join(c if c in details[level - 1:] else f'NULL AS {c}' for c in shown)}, n_travellers, n_arrivals FROM groups{level}"
        for level in range(1, 6))


EXPECTED_SQL: dict[str, str] = {
    "publish_anonymous_arrivals": _q(_published()),
    "complete_city_temperatures": _q(
        f", months AS (SELECT {LAT} AS lat, {LON} AS lon, record_date, avg(average_temp) AS average_temp FROM "
        "(SELECT DISTINCT * EXCLUDE (batch_path) FROM temperature_readings WHERE country = 'United States') GROUP BY 1, 2, 3), "
        "own AS (SELECT DISTINCT city_id, latitude, longitude FROM cities WHERE latitude IS NOT NULL AND longitude IS NOT NULL), "
        "positions AS (SELECT * FROM own UNION SELECT city_id, latitude, longitude FROM airport_facts WHERE latitude IS NOT NULL "
        "AND longitude IS NOT NULL AND city_id NOT IN (SELECT city_id FROM own)), "
        "near AS (SELECT city_id, lat, lon, min(2 * 6371.0 * asin(sqrt(pow(sin(radians(latitude - lat) / 2), 2) "
        "+ cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))) AS distance_km "
        "FROM positions CROSS JOIN (SELECT DISTINCT lat, lon FROM months WHERE lat IS NOT NULL AND lon IS NOT NULL) GROUP BY 1, 2, 3) "
        "SELECT city_id, record_date, average_temp, distance_km FROM (SELECT *, row_number() OVER (PARTITION BY city_id, record_date "
        "ORDER BY distance_km, lat, lon) AS r FROM near JOIN months USING (lat, lon) WHERE distance_km <= 150 AND average_temp IS NOT NULL) WHERE r = 1"),
    "decode_immigration_fields": _q(
        "SELECT record_id, original_id, record_date, record_year, record_month, ins_num, admission_number, "
        "admission_date, country_of_citizen_code, country_of_resident_code, port_id, address_state, mode_id, "
        "visa_id, visa_type, visa_post, birth_year, arrival_date, arrival_flag, occupation, flight_number, "
        "airline, departure_date, departure_flag, update_flag, match_flag, batch_path FROM decoded"),
    "clean_temperature_coordinates": _q(
        f"SELECT record_date, average_temp, uncertainty, city, country, latitude, longitude, batch_path, "
        f"{LAT} AS numeric_lat, {LON} AS numeric_long FROM temperature_readings"),
    "parse_airport_codes": _q(
        "SELECT airport_id, country, region, coordinate, state_code, latitude, longitude FROM airports_parsed"),
    "assign_city_ids": _q("SELECT * FROM numbered_cities"),
    "enrich_cities_with_coordinates": _q(f"SELECT {CITY_COLUMNS13} FROM enriched_cities"),
    "build_city_dimension": _q(f"SELECT {CITY_COLUMNS13} FROM cities"),
    "find_ambiguous_city_coordinates": _q(
        "SELECT city, latitude, longitude, count(*) AS n_rows FROM enriched_cities "
        "WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL HAVING count(*) > 1"),
    "conflicting_city_measures": _q(
        "SELECT r.city, r.state, v.n_versions, r.n_rows FROM "
        "(SELECT city, state, count(*) AS n_rows FROM demographics GROUP BY ALL) r JOIN "
        "(SELECT city, state, count(*) AS n_versions FROM (SELECT DISTINCT city, state, state_code, "
        f"{CITY_MEASURES} FROM demographics) GROUP BY ALL) v "
        "ON r.city IS NOT DISTINCT FROM v.city AND r.state IS NOT DISTINCT FROM v.state WHERE v.n_versions > 1"),
    "build_race_facts": _q("SELECT record_id, city_id, race, population FROM races"),
    "build_port_dimension": _q("SELECT port_id, port_name, region_code FROM ports"),
    "build_country_dimension": "SELECT country_code, country FROM country_codes",
    "build_visa_type_dimension": "SELECT visa_id, visa_type FROM visa_types",
    "build_transport_mode_dimension": "SELECT mode_id, mode FROM transport_modes",
    "load_airport_facts": _q("SELECT * FROM airport_facts"),
    "load_temperature_facts": _q(
        "SELECT record_id, city_id, record_date, average_temp, uncertainty FROM temperature_facts_all"),
    "load_immigration_facts": _q(f"SELECT {ARRIVAL_COLUMNS} FROM arrival_facts_all"),
    "immigration_by_port_region": _q(
        f"SELECT d.record_id, d.original_id, d.record_date, d.record_year, d.record_month, d.ins_num, "
        "d.admission_number, d.admission_date, d.country_of_citizen_code, d.country_of_resident_code, "
        "c.city_id AS port_city_id, m.mode AS transportation_mode, v.visa_type AS visa_category, d.visa_type, "
        "d.visa_post, d.birth_year, d.arrival_date, d.arrival_flag, d.occupation, d.flight_number, d.airline, "
        "d.departure_date, d.departure_flag, d.update_flag, d.match_flag FROM decoded d "
        "JOIN transport_modes m ON d.mode_id = m.mode_id JOIN visa_types v ON d.visa_id = v.visa_id "
        "JOIN ports p ON d.port_id = p.port_id "
        "JOIN city_lookup c ON c.up_city = upper(p.port_name) AND c.up_state = upper(p.region_code)"),
    "immigration_rejects": _q("SELECT * FROM arrival_reject_rows"),
    "temperature_rejects": _q(
        f"SELECT city, country, latitude, longitude, record_date, batch_path, "
        f"CASE WHEN country IS DISTINCT FROM 'United States' THEN 'not_us' "
        f"WHEN {LAT} IS NULL OR {LON} IS NULL THEN 'bad_coordinates' ELSE 'no_city' END AS reason "
        f"FROM temperature_readings t WHERE country IS DISTINCT FROM 'United States' OR {LAT} IS NULL "
        f"OR {LON} IS NULL OR NOT EXISTS (SELECT 1 FROM cities c WHERE upper(c.city) = upper(t.city) "
        f"AND c.latitude = {LAT.replace('latitude', 't.latitude')} "
        f"AND c.longitude = {LON.replace('longitude', 't.longitude')})"),
    "airport_rejects": _q("SELECT * FROM airport_reject_rows"),
    "address_port_state_mismatch": _q(
        "SELECT p.port_id, p.region_code, count(i.i94port) AS n_records, "
        "count(i.i94port) FILTER (WHERE i.i94addr IS NULL) AS n_null_state, "
        "count(i.i94port) FILTER (WHERE i.i94addr IS NOT NULL AND upper(i.i94addr) <> upper(p.region_code)) "
        "AS n_other_state FROM ports p LEFT JOIN immigration_records i ON i.i94port = p.port_id "
        "WHERE p.region_code IS NOT NULL AND p.region_code <> '' GROUP BY p.port_id, p.region_code"),
    "unmatched_port_labels": _q(
        "SELECT p.port_id, p.port_name, p.region_code, "
        "(SELECT count(*) FROM immigration_records i WHERE i.i94port = p.port_id) AS n_records "
        "FROM ports p WHERE NOT EXISTS (SELECT 1 FROM city_lookup c WHERE c.up_city = upper(p.port_name) "
        "AND c.up_state = upper(p.region_code))"),
    "duplicate_immigration_records": (
        "SELECT g.cicid, g.n_rows, g.n_folders, v.n_versions FROM "
        "(SELECT cicid, count(*) AS n_rows, count(DISTINCT batch_path) AS n_folders FROM immigration_records "
        "GROUP BY cicid HAVING count(*) > 1) g JOIN "
        "(SELECT cicid, count(*) AS n_versions FROM (SELECT DISTINCT * EXCLUDE (batch_path) FROM "
        "immigration_records) GROUP BY cicid) v ON g.cicid IS NOT DISTINCT FROM v.cicid"),
    "late_immigration_records": _q(
        "SELECT folder_date, count(*) AS n_late, CAST(max(lag) AS INTEGER) AS max_days_late FROM "
        f"(SELECT {_folder('batch_path')} AS folder_date, "
        f"{_folder('batch_path')} - {_compact('dtadfile', '%Y%m%d')} AS lag FROM immigration_records) "
        "WHERE lag IS NOT NULL AND lag > 7 GROUP BY folder_date"),
    "validate_state_codes": _q(
        "SELECT source, code, count(*) AS n_rows FROM ("
        "SELECT 'demographics' AS source, state_code AS code FROM demographics UNION ALL "
        "SELECT 'airport_codes', state_code FROM airports_parsed WHERE country = 'US' UNION ALL "
        "SELECT 'port_codes', region_code FROM ports UNION ALL "
        "SELECT 'immigration_records', upper(i94addr) FROM immigration_records) u "
        "WHERE code IS NOT NULL AND code NOT IN (SELECT state_code FROM state_codes WHERE state_code IS NOT NULL) "
        "GROUP BY source, code"),
    "landing_folder_volumes": _q(
        f"SELECT 'temperature_readings' AS source, r.batch_path, {_folder('r.batch_path')} AS folder_date, "
        "r.n_rows, d.n_distinct FROM (SELECT batch_path, count(*) AS n_rows FROM temperature_readings GROUP BY 1) r "
        "JOIN (SELECT batch_path, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM temperature_readings) "
        "GROUP BY 1) d ON r.batch_path IS NOT DISTINCT FROM d.batch_path UNION ALL "
        f"SELECT 'immigration_records', r.batch_path, {_folder('r.batch_path')}, r.n_rows, d.n_distinct "
        "FROM (SELECT batch_path, count(*) AS n_rows FROM immigration_records GROUP BY 1) r "
        "JOIN (SELECT batch_path, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM immigration_records) "
        "GROUP BY 1) d ON r.batch_path IS NOT DISTINCT FROM d.batch_path"),
    "check_temperature_load": _q(
        "SELECT 'temperature_date_overlap' AS \"check\", 'fact_temperature' AS table_name, count(*) AS observed, "
        "count(*) > 0 AS passed FROM temperature_readings t WHERE t.country = 'United States' "
        "AND t.record_date IN (SELECT record_date FROM temperature_facts_all)"),
    "check_immigration_load": _q(
        "SELECT 'immigration_key_overlap' AS \"check\", 'fact_immigration' AS table_name, count(*) AS observed, "
        "count(*) > 0 AS passed FROM decoded d WHERE EXISTS (SELECT 1 FROM arrival_facts_all f "
        "WHERE f.original_id = d.original_id AND f.record_date = d.record_date)"),
    "monthly_arrivals_by_port_city_mode": _q(
        "SELECT port_city_id, record_year, record_month, transportation_mode, count(*) AS n_arrivals "
        "FROM stored_arrivals GROUP BY ALL"),
    "arrivals_by_citizenship_and_visa": _q(
        "SELECT record_year, record_month, country_of_citizen_code, visa_category, count(*) AS n_arrivals "
        "FROM stored_arrivals GROUP BY ALL"),
    "top_ports_by_arrivals": _q(
        "SELECT record_year, record_month, rank, port_city_id, n_arrivals FROM ("
        "SELECT record_year, record_month, port_city_id, count(*) AS n_arrivals, "
        "row_number() OVER (PARTITION BY record_year, record_month ORDER BY count(*) DESC, port_city_id) AS rank "
        "FROM stored_arrivals WHERE record_year IS NOT NULL AND record_month IS NOT NULL "
        "GROUP BY record_year, record_month, port_city_id) WHERE rank <= 10"),
    "top_airlines_per_port_city": _q(
        "SELECT port_city_id, rank, airline, n_arrivals FROM (SELECT port_city_id, airline, count(*) AS n_arrivals, "
        "row_number() OVER (PARTITION BY port_city_id ORDER BY count(*) DESC, airline) AS rank "
        "FROM stored_arrivals WHERE airline IS NOT NULL GROUP BY port_city_id, airline) WHERE rank <= 3"),
    "arrivals_per_capita": _q(
        "SELECT a.port_city_id, a.record_year, a.n_arrivals, p.total_population, "
        "CASE WHEN p.total_population <> 0 THEN a.n_arrivals * 1000.0 / p.total_population END AS arrivals_per_1000 "
        "FROM (SELECT port_city_id, record_year, count(*) AS n_arrivals FROM stored_arrivals GROUP BY ALL) a "
        "LEFT JOIN (SELECT city_id, max(total_population) AS total_population FROM cities GROUP BY 1) p "
        "ON a.port_city_id = p.city_id"),
    "state_rollup_of_arrivals": _q(
        "SELECT CASE grouping(s.state_code, a.port_city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END "
        "AS level, s.state_code, a.port_city_id, count(*) AS n_arrivals FROM stored_arrivals a "
        "LEFT JOIN (SELECT city_id, min(state_code) AS state_code FROM cities GROUP BY 1) s "
        "ON a.port_city_id = s.city_id GROUP BY ROLLUP (s.state_code, a.port_city_id)"),
    "stay_length_by_visa_category": _q(
        "SELECT visa_category, count(*) AS n_rows, count(*) FILTER (WHERE departure_date IS NULL) AS n_open, "
        "count(*) FILTER (WHERE stay < 0) AS n_negative, count(*) FILTER (WHERE stay >= 0) AS n_stays, "
        "avg(stay) FILTER (WHERE stay >= 0) AS avg_stay, CAST(min(stay) FILTER (WHERE stay >= 0) AS INTEGER) "
        "AS min_stay, CAST(max(stay) FILTER (WHERE stay >= 0) AS INTEGER) AS max_stay FROM "
        "(SELECT *, departure_date - arrival_date AS stay FROM stored_arrivals) GROUP BY visa_category"),
    "overstays_by_visa_type": _q(
        "SELECT visa_type, count(*) AS n_rows, count(*) FILTER (WHERE admission_date IS NOT NULL AND "
        "departure_date IS NOT NULL) AS n_checked, count(*) FILTER (WHERE departure_date > admission_date) "
        "AS n_overstays, CASE WHEN count(*) FILTER (WHERE admission_date IS NOT NULL AND departure_date IS NOT NULL) "
        "> 0 THEN (count(*) FILTER (WHERE departure_date > admission_date))::DOUBLE / count(*) FILTER (WHERE "
        "admission_date IS NOT NULL AND departure_date IS NOT NULL) END AS overstay_rate FROM stored_arrivals "
        "GROUP BY visa_type"),
    "arrivals_age_bands": _q(
        "SELECT visa_category, CASE WHEN age BETWEEN 0 AND 120 THEN CAST(floor(age / 10) * 10 AS INTEGER) END "
        "AS age_band, count(*) AS n_arrivals FROM (SELECT *, record_year - birth_year AS age FROM stored_arrivals) "
        "GROUP BY ALL"),
    "visa_mix_cube": _q(
        "SELECT visa_category, transportation_mode, grouping(visa_category) = 0 AS by_visa, "
        "grouping(transportation_mode) = 0 AS by_mode, count(*) AS n_arrivals FROM stored_arrivals "
        "GROUP BY CUBE (visa_category, transportation_mode)"),
    "arrivals_with_country_names": _q(
        "SELECT a.country_of_citizen_code, c.country AS citizen_country, a.n_arrivals FROM "
        "(SELECT country_of_citizen_code, count(*) AS n_arrivals FROM stored_arrivals GROUP BY 1) a "
        "LEFT JOIN country_codes c ON a.country_of_citizen_code = c.country_code"),
    "arrivals_with_monthly_temperature": _q(
        "SELECT a.port_city_id, a.record_year, a.record_month, a.n_arrivals, t.typical_temp FROM "
        "(SELECT port_city_id, record_year, record_month, count(*) AS n_arrivals FROM stored_arrivals "
        "WHERE record_year IS NOT NULL AND record_month IS NOT NULL GROUP BY ALL) a LEFT JOIN "
        "(SELECT city_id, month(record_date) AS m, avg(average_temp) AS typical_temp FROM stored_temperature "
        "WHERE average_temp IS NOT NULL GROUP BY ALL) t ON a.port_city_id = t.city_id AND a.record_month = t.m"),
    "port_city_arrival_growth": _q(
        ", m AS (SELECT port_city_id, CAST(date_trunc('month', arrival_date) AS DATE) AS month, count(*) AS n "
        "FROM stored_arrivals WHERE arrival_date IS NOT NULL GROUP BY ALL) "
        "SELECT a.port_city_id, a.month, a.n AS n_arrivals, coalesce(b.n, 0) AS prev_arrivals, "
        "a.n - coalesce(b.n, 0) AS change FROM m a LEFT JOIN m b ON a.port_city_id = b.port_city_id "
        "AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"),
    "running_arrivals_per_city": _q(
        "SELECT port_city_id, arrival_date, count(*) AS n_arrivals, sum(count(*)) OVER (PARTITION BY port_city_id "
        "ORDER BY arrival_date) AS cumulative_arrivals FROM stored_arrivals WHERE arrival_date IS NOT NULL "
        "GROUP BY port_city_id, arrival_date"),
    "busiest_day_per_port_city": _q(
        "SELECT port_city_id, arrival_date, n_arrivals FROM (SELECT port_city_id, arrival_date, count(*) AS "
        "n_arrivals, row_number() OVER (PARTITION BY port_city_id ORDER BY count(*) DESC, arrival_date) AS r "
        "FROM stored_arrivals WHERE arrival_date IS NOT NULL GROUP BY port_city_id, arrival_date) WHERE r = 1"),
    "arrivals_weekday_profile": _q(
        "SELECT port_city_id, isodow(arrival_date) AS weekday, count(*) AS n_arrivals, "
        "count(*) / sum(count(*)) OVER (PARTITION BY port_city_id) AS share FROM stored_arrivals "
        "WHERE arrival_date IS NOT NULL GROUP BY port_city_id, isodow(arrival_date)"),
    "traveller_visit_counts": _q(
        "SELECT admission_number, count(DISTINCT arrival_date) AS n_visits, count(DISTINCT port_city_id) AS n_ports, "
        "min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival FROM stored_arrivals "
        "WHERE admission_number IS NOT NULL AND arrival_date IS NOT NULL GROUP BY 1 "
        "HAVING count(DISTINCT arrival_date) >= 2"),
    "monthly_city_temperature": _q(
        "SELECT city_id, record_date, count(*) AS n_readings, count(*) FILTER (WHERE average_temp IS NULL) AS n_null, "
        "avg(average_temp) AS avg_temp FROM stored_temperature GROUP BY ALL"),
    "city_temperature_anomalies": _q(
        ", k AS (SELECT * FROM stored_temperature WHERE average_temp IS NOT NULL), "
        "c AS (SELECT city_id, month(record_date) AS m, avg(average_temp) AS climate_avg FROM k GROUP BY ALL) "
        "SELECT a.city_id, a.record_date, a.month_avg, c.climate_avg, a.month_avg - c.climate_avg AS anomaly "
        "FROM (SELECT city_id, record_date, avg(average_temp) AS month_avg FROM k GROUP BY ALL) a "
        "JOIN c ON a.city_id = c.city_id AND month(a.record_date) = c.m"),
    "city_temperature_trend": _q(
        "SELECT city_id, count(*) AS n_points, 10 * regr_slope(average_temp, x) AS slope_per_decade FROM "
        "(SELECT city_id, average_temp, (record_date - DATE '1900-01-01') / 365.25 AS x FROM stored_temperature "
        "WHERE average_temp IS NOT NULL) GROUP BY city_id HAVING count(*) >= 24 AND var_pop(x) > 0"),
    "temperature_coverage_by_city": _q(
        "SELECT city_id, min(record_date) AS first_month, max(record_date) AS last_month, "
        "count(DISTINCT record_date) AS n_months, "
        "datediff('month', date_trunc('month', min(record_date)), date_trunc('month', max(record_date))) + 1 "
        "- count(DISTINCT date_trunc('month', record_date)) AS n_gap_months "
        "FROM stored_temperature WHERE average_temp IS NOT NULL GROUP BY city_id"),
    "temperature_extremes_by_city": _q(
        ", m AS (SELECT city_id, record_date, avg(average_temp) AS t FROM stored_temperature "
        "WHERE average_temp IS NOT NULL GROUP BY ALL) "
        "SELECT w.city_id, w.record_date AS warmest_month, w.t AS warmest_temp, c.record_date AS coldest_month, "
        "c.t AS coldest_temp FROM "
        "(SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY t DESC, record_date) AS r FROM m) w JOIN "
        "(SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY t, record_date) AS r FROM m) c "
        "ON w.city_id = c.city_id AND w.r = 1 AND c.r = 1"),
    "fill_missing_temperatures": _q(
        "SELECT s.record_id, s.city_id, s.record_date, s.average_temp, coalesce(s.average_temp, c.t) AS filled_temp, "
        "s.average_temp IS NULL AND coalesce(s.average_temp, c.t) IS NOT NULL AS filled FROM stored_temperature s "
        "LEFT JOIN (SELECT city_id, month(record_date) AS m, avg(average_temp) AS t FROM stored_temperature "
        "WHERE average_temp IS NOT NULL GROUP BY ALL) c ON s.city_id = c.city_id AND month(s.record_date) = c.m"),
    "airports_per_city_by_type": _q(
        "SELECT city_id, airport_type, count(DISTINCT airport_id) AS n_airports FROM airport_facts GROUP BY ALL"),
    "airports_by_state_and_type": _q(
        "SELECT state_code, airport_type, count(DISTINCT airport_id) AS n_airports, "
        "count(DISTINCT airport_id) FILTER (WHERE city IS NOT NULL) AS n_with_city "
        "FROM (SELECT DISTINCT * FROM airports_parsed) WHERE country = 'US' GROUP BY ALL"),
    "race_share_by_city": _q(
        "SELECT r.record_id, r.city_id, r.race, r.population, t.city_total, "
        "CASE WHEN t.city_total <> 0 THEN r.population / t.city_total END AS share FROM races r "
        "JOIN (SELECT city_id, CAST(coalesce(sum(population), 0) AS BIGINT) AS city_total FROM races GROUP BY 1) t "
        "ON r.city_id = t.city_id"),
    "city_profile": _q(
        "SELECT b.city_id, b.city, b.state, b.total_population, coalesce(r.n, 0) AS n_races, "
        "coalesce(a.n, 0) AS n_airports, coalesce(i.n, 0) AS n_arrivals, t.avg_temp, t.first_reading, "
        "t.last_reading FROM (SELECT city_id, min(city) AS city, min(state) AS state, "
        "max(total_population) AS total_population FROM cities GROUP BY 1) b "
        "LEFT JOIN (SELECT city_id, count(*) AS n FROM races GROUP BY 1) r ON b.city_id = r.city_id "
        "LEFT JOIN (SELECT city_id, count(DISTINCT airport_id) AS n FROM airport_facts GROUP BY 1) a "
        "ON b.city_id = a.city_id "
        "LEFT JOIN (SELECT port_city_id, count(*) AS n FROM stored_arrivals GROUP BY 1) i ON b.city_id = i.port_city_id "
        "LEFT JOIN (SELECT city_id, avg(average_temp) AS avg_temp, min(record_date) AS first_reading, "
        "max(record_date) AS last_reading FROM stored_temperature GROUP BY 1) t ON b.city_id = t.city_id"),
    "incremental_city_ids": _q(
        ", old_rows AS (SELECT DISTINCT city, state_code, state, " + CITY_MEASURES + " FROM demographics "
        "WHERE regexp_matches(city, '^[A-M]')), "
        "old_dim AS (SELECT count(*) OVER (ORDER BY state ASC NULLS FIRST, city ASC NULLS FIRST) AS city_id, * "
        "FROM old_rows), old_ids AS (SELECT state, city, max(city_id) AS city_id FROM old_dim GROUP BY ALL), "
        "fresh AS (SELECT * FROM city_rows c WHERE NOT EXISTS (SELECT 1 FROM old_ids o WHERE "
        "c.state IS NOT DISTINCT FROM o.state AND c.city IS NOT DISTINCT FROM o.city)) "
        "SELECT o.city_id, c.city, c.state_code, c.state, " + ", ".join("c." + m.strip() for m in CITY_MEASURES.split(",")) +
        " FROM city_rows c JOIN old_ids o ON c.state IS NOT DISTINCT FROM o.state AND c.city IS NOT DISTINCT FROM "
        "o.city UNION ALL SELECT (SELECT coalesce(max(city_id), 0) FROM old_dim) + count(*) OVER (ORDER BY state "
        "ASC NULLS FIRST, city ASC NULLS FIRST), city, state_code, state, " + CITY_MEASURES + " FROM fresh"),
    "ambiguous_city_clusters": _q(
        ", located AS (SELECT DISTINCT city_id, latitude, longitude FROM enriched_cities "
        "WHERE latitude IS NOT NULL AND longitude IS NOT NULL), "
        "links AS (SELECT DISTINCT a.city_id AS u, b.city_id AS v FROM located a JOIN located b "
        "ON a.latitude = b.latitude AND a.longitude = b.longitude), "
        "reach(u, v) AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u) "
        "SELECT u AS city_id, min(v) AS cluster_id, count(DISTINCT v) AS cluster_size FROM reach GROUP BY u"),
    "airport_nearest_city": _q(_NEAREST + "SELECT * FROM placed"),
    "airport_facts_with_nearest_city": _q(
        _NEAREST + "SELECT *, false AS placed_by_distance, CAST(NULL AS DOUBLE) AS distance_km FROM airport_facts UNION ALL "
        "SELECT DISTINCT a.airport_id, a.airport_type, a.airport_name, a.elevation_in_ft, a.gps_code, a.iata_code, a.local_code, "
        "a.latitude, a.longitude, p.city_id, true, p.distance_km FROM airports_parsed a JOIN placed p USING (airport_id) WHERE a.country = 'US'"),
    "correction_candidates": _q(
        ", located AS (SELECT DISTINCT city_id, city, state, latitude, longitude FROM enriched_cities "
        "WHERE latitude IS NOT NULL AND longitude IS NOT NULL), "
        "links AS (SELECT DISTINCT a.city_id AS u, b.city_id AS v FROM located a JOIN located b "
        "ON a.latitude = b.latitude AND a.longitude = b.longitude), "
        "reach(u, v) AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u), "
        "clusters AS (SELECT u AS city_id, min(v) AS cluster_id FROM reach GROUP BY u), "
        "stations AS (SELECT * FROM located JOIN clusters USING (city_id)), "
        "ambiguous AS (SELECT cluster_id FROM stations GROUP BY cluster_id "
        "HAVING count(DISTINCT city_id) > 1 OR count(DISTINCT (latitude, longitude)) > 1), "
        "pairs AS (SELECT s.*, 2 * 6371.0 * asin(sqrt(pow(sin(radians(a.latitude - s.latitude) / 2), 2) "
        "+ cos(radians(s.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - s.longitude) / 2), 2))) AS km "
        "FROM stations s LEFT JOIN airport_facts a ON a.city_id = s.city_id AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL "
        "WHERE s.cluster_id IN (FROM ambiguous)) "
        "SELECT cluster_id, city_id, city, state, CASE WHEN km <= 150 THEN latitude END AS latitude, "
        "CASE WHEN km <= 150 THEN longitude END AS longitude, km AS distance_km FROM pairs "
        "QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY km NULLS LAST, latitude, longitude) = 1"),
    "travellers_present_by_day": _q(
        ", stays AS (SELECT port_city_id, arrival_date AS a, departure_date AS d FROM stored_arrivals "
        "WHERE arrival_date IS NOT NULL AND (departure_date IS NULL OR departure_date >= arrival_date)), "
        "days AS (SELECT port_city_id, a AS day FROM stays UNION SELECT port_city_id, d FROM stays WHERE d IS NOT NULL) "
        "SELECT port_city_id, day, count(*) FILTER (WHERE a = day) AS n_arrived, count(*) FILTER (WHERE d = day) AS n_departed, "
        "count(*) FILTER (WHERE a <= day AND (d IS NULL OR d > day)) AS n_present, count(*) FILTER (WHERE a <= day AND d IS NULL) AS n_open "
        "FROM days JOIN stays USING (port_city_id) GROUP BY port_city_id, day"),
    "preview_failing_rows": _q(
        "SELECT CAST(row_number() OVER (ORDER BY reason ASC NULLS FIRST, batch_path ASC NULLS FIRST, cicid ASC "
        "NULLS FIRST, i94port ASC NULLS FIRST, i94addr ASC NULLS FIRST) AS INTEGER) AS position, cicid, batch_path, "
        "i94port, i94addr, reason FROM arrival_reject_rows ORDER BY position LIMIT 20"),
    "raw_null_profile": " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE \"{column}\" IS NULL) AS n_null FROM {table}"
        for table, columns in _RAW_COLUMNS.items() for column in columns),
    "port_city_resolution_by_rule": _q(
        ", by_rule AS (SELECT d.port_id, c.city_id AS port_city_id, c.up_state = d.address_state AS by_address, "
        "c.up_state = upper(p.region_code) AS by_region FROM decoded d "
        "JOIN transport_modes m ON d.mode_id = m.mode_id JOIN visa_types v ON d.visa_id = v.visa_id "
        "JOIN ports p ON d.port_id = p.port_id JOIN city_lookup c ON c.up_city = upper(p.port_name) "
        "AND (c.up_state = d.address_state OR c.up_state = upper(p.region_code))) "
        "SELECT port_id, port_city_id, count(*) FILTER (WHERE by_address) AS n_by_address, "
        "count(*) FILTER (WHERE by_region) AS n_by_region FROM by_rule GROUP BY port_id, port_city_id"),
    "daily_load_reconciliation": _q(
        ", raw AS (SELECT folder_date, count(*) AS n_raw FROM (SELECT "
        f"{_folder('batch_path')} AS folder_date FROM immigration_records) WHERE folder_date IS NOT NULL GROUP BY 1), "
        f"facts AS (SELECT {_folder('batch_path')} AS folder_date, count(*) AS n_facts, "
        "count(*) FILTER (WHERE record_id IS NULL) AS n_no_key FROM arrival_facts_all GROUP BY 1), "
        "st AS (SELECT folder_date, count(*) AS n_stored FROM stored_arrivals GROUP BY 1), "
        f"kept AS (SELECT {_folder('batch_path')} AS folder_date, count(*) AS n_kept FROM "
        "(SELECT DISTINCT * FROM (SELECT d.*, row_number() OVER () AS rn FROM decoded d) d WHERE EXISTS ("
        "SELECT 1 FROM transport_modes m, visa_types v, ports p, city_lookup c WHERE d.mode_id = m.mode_id "
        "AND d.visa_id = v.visa_id AND d.port_id = p.port_id AND c.up_city = upper(p.port_name) "
        "AND c.up_state = d.address_state)) GROUP BY 1) "
        "SELECT raw.folder_date, raw.n_raw, raw.n_raw - coalesce(kept.n_kept, 0) AS n_rejected, "
        "coalesce(facts.n_facts, 0) AS n_facts, coalesce(st.n_stored, 0) AS n_stored, "
        "coalesce(facts.n_facts, 0) - coalesce(st.n_stored, 0) - coalesce(facts.n_no_key, 0) AS n_skipped, "
        "coalesce(facts.n_no_key, 0) AS n_no_key FROM raw LEFT JOIN facts ON raw.folder_date = facts.folder_date "
        "LEFT JOIN st ON raw.folder_date = st.folder_date LEFT JOIN kept ON raw.folder_date = kept.folder_date"),
}
