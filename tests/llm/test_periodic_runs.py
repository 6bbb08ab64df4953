"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random

import numpy as np

from citystar.llm import periodic_runs, queries
from tests.llm.rows import ODD, documents


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(12, 2 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def sequences():
    """Random words, powers of random roots, powers of periodic roots, Fibonacci and Thue-Morse words."""
    rng = random.Random(4)
    fibonacci, morse = [[0], [0, 1]], [0]
    while len(morse) < 256:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
        morse += [1 - w for w in morse]
    yield from ([], [1] * 11, [1] * 12, [1] * 500, fibonacci[-1], fibonacci[-1][5:], morse, morse[77:] + morse)
    for _ in range(300):
        letters = rng.choice([1, 2, 3, 40])
        some = lambda n: [rng.randrange(letters) for _ in range(n)]
        root = some(rng.randint(1, 60))
        tiny = (some(rng.randint(1, 4)) * 40)[:rng.randint(10, 100)]
        yield some(rng.randint(0, 200))
        yield some(9) + (root * 8)[:rng.randint(1, 8 * len(root))] + some(9)
        yield (tiny * 3)[:rng.randint(len(tiny), 3 * len(tiny))] + some(4)


def test_runs_equal_those_of_every_period():
    for words in sequences():
        assert periodic_runs.find_runs(np.array(words, np.int64)) == all_runs(words), words


def test_digests_of_whole_texts(spark):
    phrase = "Please read  the terms\tbefore use "
    texts = [*ODD, phrase * 3, "start " + phrase * 40 + "end", "a b " * 5, "a " * 20000, *[" ".join(map(str, w)) for w in list(sequences())[:60]]]
    got = {r.doc_id: r for r in queries.run_digests(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = periodic_runs.WORD.findall(text or "")
        runs = all_runs(words) if len(words) < 5000 else periodic_runs.find_runs(np.unique(words, return_inverse=True)[1])
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        r = got[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (best[1] and 1000 * best[1] // best[2])
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in dropped).encode()).hexdigest()
    assert queries.run_digests(documents(spark, ["a"]).limit(0)).isEmpty()
