"""Collocations: phrases of two or three words that occur together far more often than apart.

All texts' words are counted first. Then every position of a text is a suffix, of which the first three words matter. Suffixes
are dealt to tasks by their leading words, so that a phrase's occurrences meet, and each task sorts pointers to its suffixes by
multikey quicksort: it parts them into smaller, equal and larger by one word and goes on with the next word only within the
equal part. An equal part's size is its phrase's count, and a part with too few occurrences is given up at once.

Words are keyed by 64-bit hashes, which are checked to be free of clashes and else drawn anew. Two tables of bits of fixed
size tell tasks which words are too rare for any phrase, and which are so common that a pair of them needs several tasks:
their suffixes are also dealt by the third word, and the pair's parts are added up afterwards. A word that shares its bit with
another is only treated with more care, never counted wrongly.

Everything is counted by language; null languages count as ``und``. Null and empty texts have no words; repeated rows count each time;
an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystar.llm.words import mixed, slices, span_hashes, text_bytes, word_spans

BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
SEPARATORS = BREAKS | np.isin(np.arange(256), [9, 32])
LEAST = 10
#: Text that a task cuts at once; its suffixes and what sorting them needs take some 50 times as much memory.
SLICE_BYTES = 2 << 20
#: Suffixes that are sorted at once, about; pairs that may be more frequent are split. A task sorts one bucket after another.
BUCKET_SUFFIXES = 1_000_000
MOST_TASKS = 100_000
BITS = 1 << 23
LONG_WORD = 256
KEYS = ["first", "second", "third"]


def _hash_text(text: str | bytes, seed: int) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode() if isinstance(text, str) else text, digest_size=8, salt=seed.to_bytes(8, "little")).digest(), "little")


class _Words:
    """The words of a slice of texts: a key for each, and whether it begins a new piece of text."""

    def __init__(self, batch: pa.RecordBatch, seed: int):
        raw, offsets = text_bytes(batch.column("text"))
        self.raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
        self.starts, self.ends = word_spans(self.raw, offsets, SEPARATORS)
        hashes = span_hashes(self.raw, self.starts, self.ends, seed=seed)
        for k in np.flatnonzero(self.ends - self.starts > LONG_WORD).tolist():  # running sums are weak on long regular words
            hashes[k] = _hash_text(self.raw[self.starts[k]:self.ends[k]].tobytes(), seed)
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        self.langs = batch.column("lang").to_pylist()
        of_lang = {lang: _hash_text(lang, seed) for lang in set(self.langs)}
        self.keys = mixed(hashes + np.array([of_lang[lang] for lang in self.langs], np.uint64)[self.text]) if len(hashes) else hashes
        piece = np.searchsorted(np.flatnonzero(BREAKS[self.raw]), self.starts)
        self.begins = np.ones(len(piece) + 1, bool)
        self.begins[1:-1] = (piece[1:] != piece[:-1]) | (self.text[1:] != self.text[:-1])


def _with_language(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.length("text") > 0)


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """``(key, lang, word, n)``: how often each word occurs in each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=SLICE_BYTES):
            words = _Words(batch, seed)
            keys, at, n = np.unique(words.keys, return_index=True, return_counts=True)
            whole, spans = words.raw.tobytes(), zip(words.starts[at].tolist(), words.ends[at].tolist())
            columns = [pa.array(keys.view(np.int64)), pa.array([words.langs[k] for k in words.text[at].tolist()], pa.string()),
                       pa.array([whole[a:b] for a, b in spans], pa.binary()).cast(pa.string()), pa.array(n.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "word", "n"])

    counted = _with_language(docs).mapInArrow(count, "key long, lang string, word string, n long")
    return counted.groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def _bit_table(words: DataFrame, above: int) -> np.ndarray:
    """``BITS`` bits by the keys' last digits: whether one of their words occurs ``above`` times or more."""
    place = F.col("key").bitwiseAND(F.lit(BITS - 1)) + 1
    parts = (words.where(F.col("n") >= above).groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros(BITS // 8, np.uint8)
    for part in parts:
        size = len(part["bits"])
        table[(part["part"] - 1) * size:part["part"] * size] = np.frombuffer(part["bits"], np.uint8)
    return table


def _bits(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys.view(np.uint64) & np.uint64(BITS - 1)
    return (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _cut(batches: Iterator[pa.RecordBatch], seed: int, buckets: int, common: np.ndarray, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The suffixes of each slice, cut to three common words of one piece: one row for each bucket that they are dealt to.

    A row packs its distinct suffixes: all first words, all second, all third (0: none), then their numbers times two, plus one
    for pairs that are split over several buckets.
    """
    for batch in slices(batches, most_bytes=SLICE_BYTES):
        words = _Words(batch, seed)
        keys = np.append(words.keys, np.zeros(2, np.uint64))
        known = np.append(_bits(common, words.keys), [False, False])
        joined = known[1:] & np.append(~words.begins[1:], False) & known[:-1]  # a word and the next one
        first = np.flatnonzero(joined[:-1])
        parts = [keys[first], keys[first + 1], np.where(joined[first + 1], keys[first + 2], np.uint64(0))]
        pair = mixed(parts[0] * np.uint64(3) + parts[1])
        whole = mixed(pair + parts[2])
        split = _bits(hot, parts[0]) & _bits(hot, parts[1])
        # Sorted by where they go, with equal pairs and then equal suffixes side by side.
        low = np.uint64(0xFFFFFF)
        place = np.where(split, whole, (pair & ~low) | (whole & low))
        order = np.argsort(place)
        parts, split, place = [p[order] for p in parts], split[order], place[order]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = np.logical_or.reduce([p[1:] != p[:-1] for p in parts])
        at = np.flatnonzero(new)
        n, at = np.diff(at), at[:-1]
        bucket = ((place[at] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        parts, marked = [p[at] for p in parts], (2 * n + split[at]).astype(np.uint32)
        dealt, starts = np.unique(bucket, return_index=True)
        ends = [*starts[1:].tolist(), len(at)]
        packed = [b"".join([p[a:b].tobytes() for p in [*parts, marked]]) for a, b in zip(starts.tolist(), ends)]
        yield pa.RecordBatch.from_arrays([pa.array(dealt), pa.array(packed, pa.binary())], ["bucket", "suffixes"])


def _suffixes(docs: DataFrame, seed: int, buckets: int, common: np.ndarray, hot: np.ndarray) -> DataFrame:
    return _with_language(docs).mapInArrow(lambda batches: _cut(batches, seed, buckets, common, hot), "bucket long, suffixes binary")


def sorted_counts(keys: list[np.ndarray], n: np.ndarray, least: list[int]) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of suffixes: ``(suffix, depth, count)`` for each phrase of 2 words or more, with one suffix that begins so.

    ``keys`` holds the suffixes' words by depth (0: none) and ``n`` their numbers. At each depth, parts with fewer than
    ``least`` occurrences are given up.
    """
    parts = [(np.arange(len(n)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if len(pointers) > 1:
            words = keys[depth][pointers]
            pivot = words[len(words) >> 1]
            equal = words == pivot
            if not equal.all():
                smaller = words < pivot
                for rest in (pointers[smaller], pointers[~(smaller | equal)]):
                    if len(rest) and (len(rest) >= least[depth] or n[rest].sum() >= least[depth]):
                        parts.append((rest, depth))
                pointers = pointers[equal]
        elif not len(pointers):
            continue
        one = int(pointers[0])
        count = int(n[pointers].sum()) if len(pointers) > 1 else int(n[one])
        if count < least[depth] or keys[depth][one] == 0:
            continue
        if depth:
            yield one, depth, count
        if depth + 1 < len(keys):
            parts.append((pointers, depth + 1))


def _unpacked(rows: list[pa.Buffer]) -> tuple[list[np.ndarray], np.ndarray]:
    sizes = [row.size // 28 for row in rows]
    keys = [np.concatenate([np.frombuffer(row, np.int64, n, 8 * n * depth) for row, n in zip(rows, sizes)]) for depth in range(3)]
    return keys, np.concatenate([np.frombuffer(row, np.uint32, n, 24 * n) for row, n in zip(rows, sizes)]).astype(np.int64)


def _count_phrases(suffixes: DataFrame, tasks: int, least: int) -> DataFrame:
    """``(first, second, third, n)`` of all phrases with at least ``least`` occurrences; ``third`` is 0 for pairs."""
    def counted(rows: list[pa.Buffer]) -> Iterator[pa.RecordBatch]:
        keys, marked = _unpacked(rows)
        for split in (0, 1):
            chosen = marked & 1 == split
            if not chosen.any():
                continue
            some, n = keys if chosen.all() else [k[chosen] for k in keys], marked[chosen] >> 1
            found = np.array(list(sorted_counts(some, n, [1, 1, least] if split else [least] * 3)), np.int64).reshape(-1, 3)
            third = np.where(found[:, 1] == 2, some[2][found[:, 0]], 0)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (some[0][found[:, 0]], some[1][found[:, 0]], third, found[:, 2])], [*KEYS, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((bucket, row) for batch in batches for bucket, row in zip(batch.column("bucket").to_pylist(), batch.column("suffixes")))
        for _, of_bucket in itertools.groupby(rows, key=lambda r: r[0]):
            yield from counted([row.as_buffer() for _, row in of_bucket])  # not copied out of their batch

    dealt = suffixes.repartition(tasks, "bucket").sortWithinPartitions("bucket")
    phrases = dealt.mapInArrow(count, ", ".join(f"{k} long" for k in [*KEYS, "n"]))
    return phrases.groupBy(*KEYS).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))`` in whole numbers of up to 38 digits."""
    exact = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact(a) * exact(a)), exact(left) * exact(right))


def mine_phrases(docs: DataFrame, work_dir: str, most: int = 2000, least: int = LEAST, inside_percent: int = 50) -> DataFrame:
    """The ``most`` best phrases of each language of ``docs(text, lang)``: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its lowest-scoring cut, ``n`` the language's words. A pair is left
    out if ``inside_percent`` or more of its occurrences may lie in one phrase of three words. ``work_dir`` is a new folder
    shared by all machines.
    """
    spark = docs.sparkSession
    for seed in itertools.count(1):
        path = f"{work_dir}/words-{seed}"
        count_words(docs, seed).write.parquet(path)
        words = spark.read.parquet(path)
        if words.groupBy("key").count().where("count > 1").isEmpty():
            break
    total = words.agg(F.sum("n")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_SUFFIXES + 1)
    suffixes = _suffixes(docs, seed, buckets, _bit_table(words, least), _bit_table(words, BUCKET_SUFFIXES))
    _count_phrases(suffixes, min(buckets, MOST_TASKS), least).write.parquet(f"{work_dir}/phrases")
    phrases = spark.read.parquet(f"{work_dir}/phrases")
    pairs, triples = phrases.where("third = 0").drop("third"), phrases.where("third <> 0")
    common = words.where(F.col("n") >= least)
    word = lambda name: common.select(F.col("key").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))
    pair = lambda a, b: pairs.select(F.col("first").alias(a), F.col("second").alias(b), F.col("n").alias(f"{a}_{b}_n"))

    around = (triples.select("first", "second", "n").unionByName(triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "n"))
              .groupBy("first", "second").agg(F.max("n").alias("longer_n")))
    free = pairs.join(around, ["first", "second"], "left").where(F.col("longer_n").isNull() | (100 * F.col("longer_n") < inside_percent * F.col("n")))
    twos = (free.join(word("first"), "first").join(word("second"), "second")
            .select("first", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"), F.col("first_n").alias("l"), F.col("second_n").alias("r"))
            .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r"))))
    cuts = (triples.join(pair("first", "second"), ["first", "second"]).join(pair("second", "third"), ["second", "third"])
            .join(word("first"), "first").join(word("third"), "third").join(word("second").drop("second_n"), "second")
            .withColumns({"one": _score(F.col("n"), F.col("first_n"), F.col("second_third_n")), "two": _score(F.col("n"), F.col("first_second_n"), F.col("third_n"))}))
    by_first = F.col("one") <= F.col("two")
    threes = cuts.select("first", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("n").alias("a"),
                         F.when(by_first, F.col("first_n")).otherwise(F.col("first_second_n")).alias("l"),
                         F.when(by_first, F.col("second_third_n")).otherwise(F.col("third_n")).alias("r"), F.least("one", "two").alias("score"))
    scored = twos.unionByName(threes).join(common.select(F.col("key").alias("first"), "lang"), "first").drop("first")
    # The best of a language are chosen in groups first, so no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    grouped = scored.withColumn("_group", F.pmod(F.xxhash64("phrase"), F.lit(32)))
    best = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_group").orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", *[F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")])
