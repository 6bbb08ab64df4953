"""Quality rules whose thresholds adapt to each language and source.

Every text is measured once. For each language and source, mergeable quantile sketches (KLL) give the
quartiles of each measure, and a text is dropped if a measure lies far outside its group's usual range.
All steps are built-in DataFrame expressions.

Null texts count as empty and fail the fixed base rules, as do texts with under 20 words. Null languages
and sources form groups of their own; repeated rows are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Measures by name, as SQL over the counts, and how far a text may always exceed its group's upper quartile.
MEASURES = {
    "word_length": ("word_chars / n_words", 6.0),
    "symbols": ("n_symbols / n_words", 0.25),
    "shouts": ("n_marks / n_words", 0.25),
    "repeated_lines": ("n_dup_lines / n_words", 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.25),
}
#: How many times the range between its quartiles a measure may lie above the upper one.
SPREADS = 6.0


def _window_hashes(words: str) -> Column:
    """A hash for each run of eight words; ``words`` holds one hash for each word."""
    return F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))


def _covered(starts: str) -> Column:
    """Words that lie in one of the windows with these rising start positions."""
    state = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(starts, state, lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n")), lambda s: s["n"])


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts for each text of ``docs(doc_id, text, lang, source)``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_marks`` (exclamation marks), ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in eight-word windows that
    occur twice or more in the text).
    """
    text = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id", "lang", "source", F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_marks"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"))
    split = split.withColumns({"word_chars": F.length(F.array_join("words", "")).cast("long"), "words": F.transform("words", lambda w: F.xxhash64(w))})
    windows = split.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", "n_marks", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), _window_hashes("words").alias("hashes"))
    # Most texts repeat no window; only the others sort theirs.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    placed = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ranked = windows.withColumn("placed", F.when(repeats, placed)).drop("hashes")
    near = lambda e, k, step: F.coalesce(F.get(F.col("placed"), k + step)["h"] == e["h"], F.lit(False))
    again = F.filter("placed", lambda e, k: near(e, k, -1) | near(e, k, 1))
    starts = ranked.withColumn("starts", F.array_sort(F.transform(again, lambda e: e["i"]))).drop("placed")
    return starts.withColumn("n_repeat_words", F.coalesce(_covered("starts"), F.lit(0)).cast("long")).drop("starts")


def thresholds(counts: DataFrame) -> DataFrame:
    """The most that each measure may be, for each language and source."""
    sketches = counts.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES])
    quantile = lambda name, q: F.kll_sketch_get_quantile_double(F.col(name), F.lit(q))
    return sketches.select(F.col("lang").alias("its_lang"), F.col("source").alias("its_source"), *[
        (quantile(name, 0.75) + F.greatest(F.lit(margin), SPREADS * (quantile(name, 0.75) - quantile(name, 0.25)))).alias(f"most_{name}")
        for name, (_, margin) in MEASURES.items()])


def judge(docs: DataFrame, work_dir: str) -> DataFrame:
    """Counts and verdicts for every text: ``base_failed`` by the fixed rules, ``kept`` by all rules.

    ``work_dir`` is a new folder shared by all machines; the counts are stored there, as they are read twice.
    """
    text_counts(docs).write.parquet(work_dir)
    n = F.greatest(F.col("n_words"), F.lit(1))
    counts = docs.sparkSession.read.parquet(work_dir).withColumns({name: F.expr(rule.replace("/ n_words", "/ greatest(n_words, 1)")) for name, (rule, _) in MEASURES.items()})
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * n)
    judged = counts.withColumn("base_failed", base_failed)
    usual = thresholds(judged.where(~F.col("base_failed")))
    same = F.col("lang").eqNullSafe(F.col("its_lang")) & F.col("source").eqNullSafe(F.col("its_source"))
    within = F.lit(True)
    for name in MEASURES:
        within &= F.col(name) <= F.col(f"most_{name}")
    return (judged.join(usual, same, "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
