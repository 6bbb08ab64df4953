"""Connected components and nearest-city search against brute force."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from citystar.operators import connected_components
from citystar.plans.airports import nearest_city


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(groups[find(n)]) for n in nodes}


def components(spark, edges):
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_is_one_component(spark):
    order = list(range(1, 61))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert components(spark, edges) == {n: 1 for n in order}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 25), st.integers(1, 25)), min_size=1, max_size=30))
def test_random_graphs(spark, edges):
    assert components(spark, edges) == brute_components(edges)


def haversine(a_lat, a_lon, b_lat, b_lon):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    dp, dl = math.radians(b_lat - a_lat), math.radians(b_lon - a_lon)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_nearest_city_matches_brute_force(spark):
    rng = random.Random(11)
    # Made-up points, clustered so most airports have candidates; some sit near the
    # antimeridian and near a pole, where grid cells wrap or shrink.
    centres = [(39.5, -104.9), (64.8, -147.7), (51.0, 179.8), (51.0, -179.9), (89.7, 10.0), (-33.9, 18.4)]
    cities = [(i + 1, c[0] + rng.uniform(-0.6, 0.6), c[1] + rng.uniform(-0.9, 0.9))
              for i, c in enumerate(rng.choice(centres) for _ in range(120))]
    cities += [(500, 39.5, -104.9), (501, 39.5, -104.9)]  # a tie on distance goes to the smaller id
    airports = [(f"A{i}", c[0] + rng.uniform(-0.7, 0.7), c[1] + rng.uniform(-1.0, 1.0))
                for i, c in enumerate(rng.choice(centres) for _ in range(80))]
    airports.append(("TIE", 39.5, -104.9))
    want = {}
    for aid, lat, lon in airports:
        best = min(((haversine(lat, lon, clat, ((clon + 180) % 360) - 180), cid) for cid, clat, clon in cities),
                   default=None)
        if best and best[0] <= 50.0:
            want[aid] = best[1]
    city_df = spark.createDataFrame([(c, la, ((lo + 180) % 360) - 180) for c, la, lo in cities],
                                    "city_id bigint, latitude double, longitude double")
    airport_df = spark.createDataFrame([(a, la, ((lo + 180) % 360) - 180) for a, la, lo in airports],
                                       "airport_id string, latitude double, longitude double")
    got = {r.airport_id: r.city_id for r in nearest_city(airport_df, city_df).collect()}
    assert got == want
    assert want["TIE"] in (1, 500) and len(want) > 20
