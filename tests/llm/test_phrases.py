"""Phrase mining against plain counting of every phrase."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from citystar.llm import phrases
from tests.llm.rows import ODD, documents, prose


def plain_phrases(rows, most, least=10):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    for lang, f in counts.items():
        chosen = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [n for p, n in f.items() if len(p) == 3 and n >= least and len(phrase) == 2 and phrase in (p[:2], p[1:])]
            if any(100 * n >= 50 * a for n in longer):
                continue
            score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            chosen.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, sizes[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(chosen)[:most], 1)]
    return sorted(out)


def made_up_texts():
    rng = random.Random(9)
    vocabulary = "Zoë river stone, light above. seven Garden window never quiet! tab\tbed über".split(" ")
    texts = [prose(rng.randint(1, 120), k, vocabulary[:rng.randint(2, 12)]) for k in range(120)]
    return [*ODD, *texts, *["New  York\tCity is\nfar away" for _ in range(15)], "a a a a a a a a a a a a a a", "x" * 600 + " " + "y" * 600]


@pytest.mark.parametrize("hot", [None, 20])
def test_phrases_equal_plain_counts(spark, scratch, monkeypatch, hot):
    """With a low limit for common words, pairs of them are counted in several tasks."""
    if hot:
        monkeypatch.setattr(phrases, "BUCKET_SUFFIXES", hot)
        monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    texts = made_up_texts()
    langs = {i: [None, "en", "de", "und"][i % 4] for i in range(len(texts))}
    table = documents(spark, texts, langs)
    for most in (2000, 7):
        got = sorted(tuple(r) for r in phrases.mine_phrases(table, f"{scratch}/{most}", most=most).collect())
        assert got == plain_phrases([(t, langs[i]) for i, t in enumerate(texts)], most)
    assert phrases.mine_phrases(table.limit(0), f"{scratch}/none").isEmpty()


def test_score_is_exact_beyond_64_bits(spark):
    a, left, right = 3 * 10**12 + 7, 4 * 10**12 + 1, 9 * 10**12 + 11
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(phrases._score(row["a"], row["l"], row["r"])).first()[0] == 10**6 * a * a // (left * right)


def test_cutting_many_texts_takes_little_memory():
    texts = [prose(2000, k) for k in range(600)]
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    common, hot = np.full(phrases.BITS // 8, 255, np.uint8), np.zeros(phrases.BITS // 8, np.uint8)
    tracemalloc.start()
    rows = sum(part.num_rows for part in phrases._cut(iter([batch]), 1, 50, common, hot))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows and peak < 100 << 20, (batch.nbytes, peak)
