"""A six-row warehouse whose ids, keys and matches are worked out by hand.

All names, codes and readings are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from citystar.plans import jobs
from tests.builders import write_raw

MEASURES = {"median_age": 35.0, "total_population": 1000}
DAY = "2016/7/4"


def demographic(city, state, code, race):
    return {"city": city, "state": state, "state_code": code, "race": race, "population_by_race": 10, **MEASURES}


def reading(city, country, lat, lon, temp):
    return {"record_date": dt.date(2013, 8, 1), "average_temp": temp, "uncertainty": 0.5, "city": city,
            "country": country, "latitude": lat, "longitude": lon,
            "batch_path": f"{DAY}/GlobalLandTemperaturesByCity.csv"}


def arrival(cicid, dtadfile, port, addr, mode):
    return {"cicid": cicid, "dtadfile": dtadfile, "i94port": port, "i94addr": addr, "i94mode": mode,
            "i94visa": 1.0, "admnum": 5.5e10, "visatype": "B2", "batch_path": f"{DAY}/immigration_data.parquet"}


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("example"))
    return write_raw(spark, root, {
        "demographics": [
            demographic("Aurora", "Colorado", "CO", "Asian"), demographic("Aurora", "Colorado", "CO", "White"),
            demographic("Aurora", "Illinois", "IL", "White"), demographic("Kansas City", "Kansas", "KS", "White"),
            demographic("Kansas City", "Missouri", "MO", "White"), demographic("Reno", "Nevada", "NV", "White"),
        ],
        "temperature_readings": [
            reading("Aurora", "United States", "39.38N", "104.05W", 21.5),
            reading("Aurora", "United States", "40.99N", "87.34W", None),
            reading("Kansas City", "United States", "39.38N", "93.64W", 25.0),
            reading("Aurora", "Canada", "44.20N", "80.50W", 19.0),
        ],
        "city_corrections": [
            {"city": "Aurora", "state": "Colorado", "latitude": 39.38, "longitude": -104.05},
            {"city": "Aurora", "state": "Illinois", "latitude": 40.99, "longitude": -87.34},
        ],
        "airport_codes": [
            {"airport_id": "AP1", "airport_type": "small_airport", "airport_name": "One", "country": "US",
             "region": "US-NV", "city": "Reno", "coordinate": "-119.77, 39.50"},
            {"airport_id": "AP2", "airport_type": "small_airport", "airport_name": "Two", "country": "US",
             "region": "US-NV", "city": "RENO", "coordinate": "-119.88, 39.67"},
            {"airport_id": "AP3", "airport_type": "heliport", "airport_name": "Three", "country": "CA",
             "region": "CA-ON", "city": "Aurora", "coordinate": "-79.47, 44.00"},
        ],
        "port_codes": [{"port_id": "AUR", "port": "AURORA, CO"}, {"port_id": "RNO", "port": "RENO , NV"},
                       {"port_id": "XXX", "port": "UNKNOWN"}],
        "transport_modes": [{"mode_id": 1, "mode": "Air"}],
        "visa_types": [{"visa_id": 1, "visa_type": "Business"}],
        "immigration_records": [
            arrival(1.0, "20160401", "AUR", "co", 1.0), arrival(2.0, "20160401", "AUR", "IL", 1.0),
            arrival(3.0, "20160401", "RNO", "CO", 1.0), arrival(4.0, "20160401", "RNO", "NV", None),
            arrival(5.0, None, "RNO", "NV", 1.0), arrival(6.0, "20160401", "XXX", "NV", 1.0),
        ],
    })


def test_city_ids_follow_state_then_city(spark, example):
    rows = jobs.assign_city_ids(spark, example).select("city", "state", "city_id").collect()
    assert sorted((r.city_id, r.city, r.state) for r in rows) == [
        (1, "Aurora", "Colorado"), (2, "Aurora", "Illinois"), (3, "Kansas City", "Kansas"),
        (4, "Kansas City", "Missouri"), (5, "Reno", "Nevada")]


def test_race_record_ids(spark, example):
    rows = jobs.build_race_facts(spark, example).collect()
    assert sorted((r.record_id, r.city_id, r.race) for r in rows) == [
        (1, 1, "Asian"), (2, 1, "White"), (3, 2, "White"), (4, 3, "White"), (5, 4, "White"), (6, 5, "White")]


def test_enrichment_fans_out_and_corrections_collapse(spark, example):
    assert jobs.enrich_cities_with_coordinates(spark, example).count() == 7
    assert jobs.find_ambiguous_city_coordinates(spark, example).count() == 3
    dim = jobs.build_city_dimension(spark, example).collect()
    assert len(dim) == 5
    located = {r.city_id: (r.latitude, r.longitude) for r in dim}
    assert located[1] == (39.38, -104.05) and located[2] == (40.99, -87.34)
    assert located[5] == (None, None)


def test_temperature_facts(spark, example):
    facts = jobs.load_temperature_facts(spark, example).collect()
    assert sorted(r.city_id for r in facts) == [1, 2, 3, 4]
    by_city = {r.city_id: r for r in facts}
    assert by_city[2].record_id == "4608cae0cc9632af124cab99cf07b893"
    assert by_city[2].average_temp is None


def test_airport_facts_are_case_sensitive(spark, example):
    facts = jobs.load_airport_facts(spark, example).collect()
    assert [(r.airport_id, r.city_id, r.latitude) for r in facts] == [("AP1", 5, 39.5)]
    reasons = {r.airport_id: r.reason for r in jobs.airport_rejects(spark, example).collect()}
    assert reasons == {"AP2": "no_city", "AP3": "not_us"}


def test_immigration_facts_follow_the_address_state(spark, example):
    facts = {r.original_id: r for r in jobs.load_immigration_facts(spark, example).collect()}
    assert sorted(facts) == [1, 2, 5]
    assert facts[1].port_city_id == 1 and facts[1].record_id == "a37ba740dbc04061e0fc66c877c646f4"
    assert facts[2].port_city_id == 2
    assert facts[5].port_city_id == 5 and facts[5].record_id is None
    reasons = {int(r.cicid): r.reason for r in jobs.immigration_rejects(spark, example).collect()}
    assert reasons == {3: "no_city", 4: "no_mode", 6: "no_city"}


def test_load_checks_pass(spark, example):
    assert [tuple(r) for r in jobs.check_temperature_load(spark, example).collect()] == [
        ("temperature_date_overlap", "fact_temperature", 3, True)]
    assert [tuple(r) for r in jobs.check_immigration_load(spark, example).collect()] == [
        ("immigration_key_overlap", "fact_immigration", 2, True)]
