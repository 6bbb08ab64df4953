"""Secret scans against plain regular expressions and entropies counted window by window.

All credentials here are made up for the test.
"""

import hashlib
import math
import random
import re
from collections import Counter

from citystar.llm import queries, secrets
from tests.llm.rows import ODD, documents

PLAIN = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
         "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
KEY = "kJ8s9Dk2Lm4Qw7Zx1Vb6Nn3T"


def plain_spans(text):
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PLAIN.items()):
        pattern = pattern.replace("(password|passwd|secret|token|api_?key)", "((?i:password|passwd|secret|token|api_?key))")
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [span for _, _, span in sorted(found)]


def made_up_texts():
    rng = random.Random(5)
    parts = ["token", "Secret", '"', ":", "=", " ", "  ", "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "0123", "é", "🙂", "\n", "api_key", "pass", "password", "longvalue99", "x"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]


def test_pattern_spans_equal_plain_regular_expressions(spark, tmp_path):
    texts = [*ODD, *made_up_texts(), 'secret: "token":abcdefgh', "token=abcdefgh " * 700, "token=short password=abcdefgh1"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = plain_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert [s for s in got[i].spans.split(",") if s and not s.startswith(secrets.ENTROPY)] == spans
        assert [got[i][f"n_{kind}"] for kind in PLAIN] == [sum(s.startswith(kind) for s in spans) for kind in PLAIN]


def test_entropy_is_that_of_the_best_window(spark):
    rng = random.Random(2)
    values = ["".join(rng.choices(secrets.KEY_CHARACTERS[:rng.choice([1, 2, 9, 66])], k=rng.randint(20, 70))) for _ in range(60)]

    def entropy(window):
        return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())

    frame = spark.createDataFrame([(v,) for v in [*values, "short"]], "value string")
    got = {r.value: r.bits for r in frame.select("value", secrets.highest_entropy(frame["value"]).alias("bits")).collect()}
    assert got.pop("short") is None
    for value, bits in got.items():
        assert math.isclose(bits, max(entropy(value[k:k + 20]) for k in range(len(value) - 19)), abs_tol=1e-9)


def test_unknown_keys_are_found_and_public_forms_are_not(spark):
    texts = [f"use {KEY} here", "see /usr/lib/python3/dist-packages/Foo", "id 123e4567-e89b-12d3-a456-426614174000",
             "antidisestablishmentarianismus", "12345678901234567890123", f"token={KEY}", None]
    rows = secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    found = [[(secrets.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in rows]
    assert found == [[("entropy", 4, 28)], [], [], [], [], [("assign", 0, 30)], []]
    allowed = secrets.find_secrets(documents(spark, texts[:1]), allowed=["^kJ8s"])
    assert allowed.first().spans == []
    assert secrets.find_secrets(documents(spark, ["a"]).limit(0)).isEmpty()
