"""Approximate answers against exact brute force on the shared tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from citystar.plans import arrivals
from citystar.plans.context import Inputs
from tests.compare import data_dir


def test_distinct_travellers_within_bounds(spark):
    facts = Inputs(spark, data_dir("sf0.01")).stored_arrivals
    keys = ["port_city_id", "record_year", "record_month"]
    exact = {tuple(r[k] for k in keys): r.n for r in
             facts.groupBy(*keys).agg(F.count_distinct("admission_number").alias("n")).collect()}
    got = {tuple(r[k] for k in keys): r.approx_travellers for r in arrivals.approx_travellers(facts).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_stay_quantiles_within_rank_bounds(spark):
    facts = Inputs(spark, data_dir("sf0.01")).stored_arrivals
    stay = F.datediff("departure_date", "arrival_date")
    stays = {}
    for r in facts.where(stay >= 0).select("visa_category", stay.alias("s")).collect():
        stays.setdefault(r.visa_category, []).append(r.s)
    for r in arrivals.approx_stay_quantiles(facts).collect():
        values = sorted(stays[r.visa_category])
        n = len(values)
        assert r.n_stays == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n
