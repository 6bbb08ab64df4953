"""Small documents made up for the tests, with odd ones among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, class int"


def documents(spark, texts, langs=None, sources=None):
    """A documents table with two columns whose names the operators use themselves."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i, "web"), len(t) if t is not None else None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(n, seed, words="river stone light above seven garden window never quiet morning paper travel".split()):
    return " ".join(random.Random(seed).choices(words, k=n))


ODD = [None, "", " ", "\n\n", "a", "Zoë  has   spaces ", " <|endoftext|> inside<|endoftext|>", "x" * 3000, prose(3000, 1), prose(40, 2), prose(40, 2), "tab\tand\x0bfeed\x0c.", "１２ ▁ wide"]
