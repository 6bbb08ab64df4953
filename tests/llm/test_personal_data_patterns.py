"""Personal-data patterns on any text: the plain patterns' matches, in time that grows with the text's length.

Addresses and numbers are made up.
"""

import random
import time

import pytest

from citystar.llm import personal_data


def test_matches_equal_those_of_the_plain_patterns():
    rng = random.Random(11)
    parts = ["a", "b.c", "_", "%", "@", "@x.org", ".", "-", "1", "22", "999", "10.0.0.7", "+", " ", "(", ")", "4111 1111 1111 1111", "é"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        for kind, pattern in personal_data.PATTERNS.items():
            assert [m.span() for m in personal_data._matches(kind, text)] == [m.span() for m in pattern.finditer(text)], (kind, text)


def test_zeros_before_a_number_do_not_count():
    text = "1.2.3." + "0" * 5000 + "4"
    assert ("ip" in {kind for _, _, kind in personal_data.pattern_spans(text)}) and not personal_data.pattern_spans("1.2.3." + "0" * 5000 + "400")


@pytest.mark.parametrize("text", ["1" * 10**6, "a" * 10**6 + " b@c", "1." * 500_000, "a@" * 500_000, "a.b@c-" * 170_000])
def test_long_runs_take_no_longer_than_other_texts(text):
    started = time.process_time()
    personal_data.pattern_spans(text)
    assert time.process_time() - started < 3
