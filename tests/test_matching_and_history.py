"""Name suggestions, column dependencies and the city history against brute force on small rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from citystar.plans import dependencies, history, matching
from citystar.sources import Warehouse
from tests.builders import raw_frame


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_cities_equal_all_comparisons(spark):
    rng = random.Random(6)
    letters = "ABñÉ🙂"
    word = lambda most: "".join(rng.choices(letters, k=rng.randint(0, most)))
    cities = [(k, word(7) if k % 5 else "San José del Río " * 4 + word(3), rng.choice(["CO", "co", "NY", None])) for k in range(60)]
    cities += [(99, None, "CO"), (1, cities[1][1], cities[1][2])]
    names = [("a", word(9), rng.choice(["CO", "Ny", None])) for _ in range(150)]
    names += [("a", f"  {c[1].lower()}x ", c[2]) for c in cities[:30]] + [("b", None, "CO"), names[0]]
    got = {(r.source, r.name, r.state_code): (r.n_edits, r.city_id, r.city) for r in matching.nearest_cities(
        spark.createDataFrame(names, "source string, name string, state_code string"), spark.createDataFrame(cities, "city_id long, city string, state_code string")).collect()}
    want = {}
    for name in names:
        near = [(edits(name[1].upper().strip(), city.upper().strip()), k, city) for k, city, state in cities
                if None not in (name[1], name[2], city, state) and state.upper() == name[2].upper()]
        if near and min(near)[0] <= 2:
            want[name] = min(near)
    assert got == want and len(want) > 50


def test_dependencies_equal_all_sets(spark):
    rng = random.Random(8)
    rows = [(c := rng.randrange(12), c // 3, rng.choice([None, "x", "y"]), c // 3 if rng.random() > 0.02 else 9, float(rng.randrange(4))) for _ in range(300)]
    names = ["city", "state", "race", "code", "size"]
    distinct = set(rows)

    def exceptions(chosen, other):
        groups = {}
        for row in distinct:
            of_key = groups.setdefault(tuple(row[c] for c in chosen), {})
            of_key[row[other]] = of_key.get(row[other], 0) + 1
        return sum(sum(g.values()) - max(g.values()) for g in groups.values())

    want = {}
    for size in range(1, 5):
        for chosen in combinations(range(5), size):
            for other in set(range(5)) - set(chosen):
                if not any(o == other and set(c) < set(chosen) for c, o in want) and 100 * exceptions(chosen, other) <= 10 * len(distinct):
                    want[chosen, other] = exceptions(chosen, other)
    table = spark.createDataFrame(rows, "city int, state int, race string, code int, size double")
    got = {(r.determinant, r.dependent): r.n_exceptions for r in dependencies.minimal_dependencies(table, 10).collect()}
    assert got == {(",".join(names[c] for c in chosen), names[other]): n for (chosen, other), n in want.items()}
    assert dependencies.minimal_dependencies(table.limit(0)).columns == ["determinant", "dependent", "n_exceptions"]


def test_history_gives_each_edition_back(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    city = lambda name, state, age, race="White": {"city": name, "state": state, "state_code": state[:2].upper() if state else None, "median_age": age, "race": race}
    first = [city("Aurora", "Colorado", 30.0), city("Aurora", "Colorado", 30.0, "Asian"), city("Boulder", "Colorado", 31.0), city(None, None, None)]
    second = [city("Aurora", "Colorado", 35.0), city("Boulder", "Colorado", 31.0), city("Akron", "Ohio", 40.0), city(None, None, None)]
    dates = [dt.date(2010, 1, 1), dt.date(2020, 1, 1), dt.date(2030, 1, 1)]
    editions = dict(zip(dates, [first, second, first]))
    for date, rows in editions.items():
        for _ in range(2):
            stored = history.load_edition(wh, raw_frame(spark, "demographics", rows), date).collect()
        for day in [d for d in dates if d <= date]:
            valid = [(r.city, r.median_age) for r in stored if r.valid_from <= day and (r.valid_to is None or day < r.valid_to)]
            assert sorted(valid, key=str) == sorted({(r["city"], r["median_age"]) for r in editions[day]}, key=str)
    ids = {(r.state, r.city): r.city_id for r in stored}
    assert len(stored) == 6 and all(r.city_id == ids[r.state, r.city] for r in stored) and sorted(ids.values()) == [1, 2, 3, 4]
    with pytest.raises(ValueError, match="older"):
        history.load_edition(wh, raw_frame(spark, "demographics", first), dates[0])
