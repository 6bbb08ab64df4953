"""Forecast against numpy least squares; overstay model against held-out accuracy."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from citystar.plans import forecast, risk
from citystar.sources import schemas


def test_trend_forecast_matches_least_squares(spark):
    # Made-up monthly counts; city 2 has months without arrivals, which count as zero.
    history = {1: [5, 7, 9, 12], 2: [10, 0, 0, 4, 3, 0, 8]}
    rows = [(city, dt.date(2016, 1 + i, 1), n) for city, counts in history.items()
            for i, n in enumerate(counts) if n]
    df = spark.createDataFrame(rows, "port_city_id bigint, month date, n_arrivals bigint")
    got = {(r.port_city_id, r.months_ahead): r.forecast_arrivals
           for r in forecast.linear_trend_forecast(df, horizon=2).collect()}
    for city, counts in history.items():
        slope, intercept = np.polyfit(np.arange(len(counts)), np.array(counts, dtype=float), 1)
        for h in (1, 2):
            want = max(0.0, intercept + slope * (len(counts) - 1 + h))
            assert got[(city, h)] == pytest.approx(want, abs=1e-9)


def made_up_facts(spark, n, seed):
    """Records where student visas usually overstay and business visas rarely do."""
    rng = random.Random(seed)
    rows = []
    names = schemas.FACT_IMMIGRATION.names
    for i in range(n):
        visa = rng.choice(["F1", "B1", "B2"])
        overstay = rng.random() < {"F1": 0.85, "B1": 0.1, "B2": 0.3}[visa]
        arrival = dt.date(2016, 5, 1)
        admitted = arrival + dt.timedelta(days=90)
        departure = admitted + dt.timedelta(days=rng.randint(1, 40) if overstay else -rng.randint(1, 80))
        row = dict.fromkeys(names)
        row.update(record_id=f"r{i}", port_city_id=1, visa_type=visa, arrival_date=arrival,
                   admission_date=admitted, departure_date=departure, record_year=2016, birth_year=1980)
        rows.append(tuple(row[c] for c in names))
    return spark.createDataFrame(rows, schemas.FACT_IMMIGRATION)


def test_overstay_model_beats_the_base_rate_on_held_out_rows(spark):
    train = risk.closed_records(made_up_facts(spark, 600, 1))
    test = risk.closed_records(made_up_facts(spark, 300, 2))
    model = risk.fit(train)
    scored = risk.probability_of_overstay(model, test).collect()
    accuracy = sum((r.overstay_risk > 0.5) == (r.label == 1.0) for r in scored) / len(scored)
    base = max(sum(r.label for r in scored), len(scored) - sum(r.label for r in scored)) / len(scored)
    assert accuracy > base + 0.1


def test_open_records_are_scored(spark):
    closed = made_up_facts(spark, 200, 3)
    still_here = (made_up_facts(spark, 10, 4).drop("departure_date")
                  .selectExpr("*", "CAST(NULL AS DATE) AS departure_date").select(*schemas.FACT_IMMIGRATION.names))
    rows = risk.score_open_records(closed.unionByName(still_here)).collect()
    assert len(rows) == 10 and all(0.0 <= r.overstay_risk <= 1.0 for r in rows)


def test_facts_are_derived_once_to_learn_from_and_to_score(spark):
    derived = spark.sparkContext.accumulator(0)

    def count(visa):
        derived.add(1)
        return visa

    facts = made_up_facts(spark, 200, 5).withColumn("visa_type", F.udf(count, "string").asNondeterministic()("visa_type"))
    risk.score_open_records(facts).collect()
    assert derived.value == 200
