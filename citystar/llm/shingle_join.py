"""Jaccard similarity join of whole texts on word n-grams, and the groups that its links form.

Texts are sets of distinct five-word shingles, hashed to 64 bits. Texts with the same set form one class
and are joined once. Two sets that are similar enough must share one of their first shingles in any
fixed order, so only classes that meet there are compared; shingles that many texts use come last in the
order. Comparing takes three steps, each exact in what it rules out:

1. classes meet in tiles of a band of set sizes, as sets of far different size can't link;
2. hashed bitmaps of the sets: bits that only one has bound the overlap from above;
3. the sorted sets themselves are intersected.

Two first rounds compare each class with one other at each of its shingles: the smallest, then one of the
largest group there. They find large groups of near copies with few comparisons. The last round compares
all classes that still lie in different groups. For it, classes that meet the same large group are put in
blocks, and a tile compares two blocks by their bitmaps at once, so that only likely pairs become rows. Texts
that are just too different from a large group are still compared with all of its members, but within
tiles. No link is lost and no group is gathered in one place.

Null texts and those without words have no shingles and link with nothing. A text of fewer than five words
has its whole sequence as the only shingle. Repeated rows are copies of each other; an empty table gives no
rows. Sets are told apart by a 64-bit digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystar.llm.words import hashed_words, mixed, slices
from citystar.operators.graph import connected_components

WORDS = 5
#: The similarity to link at is 3/4: 4 * shared >= 3 * union.
SHARED, UNION = 4, 3
#: Slots of the table that says how common a shingle is, and of the filter of texts to read again.
SLOT_BITS, FILTER_BITS = 20, 23
COMMON_FROM = 8
#: Bits of a bitmap for each shingle, at least.
BITS_EACH = 2
#: Classes at one shingle that a task holds at a time.
MOST_HELD = 1 << 16
#: Bytes of bitmaps in a block of classes, about, and blocks that are compared in one place.
BLOCK_BYTES, BLOCKS_TOGETHER = 1 << 15, 32
_STEPS = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 2**64)) for k in range(WORDS)]
_SETS = "doc_id long, n_shingles long, class long, bits binary, common array<long>, uses array<long>"


def _shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    words, at = hashed_words(column)
    full = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k, step in enumerate(_STEPS):
        full += words[k:k + len(full)] * step
    full, out = mixed(full), []
    for low, high in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if high - low >= WORDS:
            out.append(np.unique(full[low:high - WORDS + 1]))
        else:
            short = words[low:high]
            out.append(mixed((short * np.array(_STEPS[:len(short)], np.uint64)).sum(keepdims=True) + np.uint64(len(short))) if len(short) else short)
    return out


def _class_of(shingles: np.ndarray) -> int:
    """A digest of a set."""
    return int(mixed(shingles.sum(keepdims=True) + mixed(np.bitwise_xor.reduce(shingles, keepdims=True))).view(np.int64)[0])


def _bitmap(shingles: np.ndarray) -> bytes:
    """A set as bits: ``BITS_EACH`` or more for each shingle, a power of two in all."""
    size = max(64, 1 << (BITS_EACH * len(shingles) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, and one for each slice with the shingles that several of its texts have."""
    for batch in slices(batches):
        sets = _shingle_sets(batch.column("text"))
        shingles, uses = np.unique(np.concatenate(sets), return_counts=True)
        again, ids = uses > 1, batch.column("doc_id").to_pylist()
        yield pa.RecordBatch.from_arrays([
            pa.array([*ids, None], pa.int64()), pa.array([*map(len, sets), None], pa.int64()),
            pa.array([*[_class_of(s) if len(s) else None for s in sets], None], pa.int64()), pa.array([*[_bitmap(s) if len(s) else None for s in sets], None], pa.binary()),
            pa.array([*[None] * len(sets), shingles[again].view(np.int64)], pa.list_(pa.int64())), pa.array([*[None] * len(sets), uses[again]], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "class", "bits", "common", "uses"])


def _commonness(described: DataFrame) -> np.ndarray:
    """For each slot of shingles, the logarithm of how many texts have its commonest one, from ``COMMON_FROM`` on."""
    pairs = described.where("common IS NOT NULL").select(F.explode(F.arrays_zip("common", "uses")).alias("x"))
    common = pairs.groupBy(F.col("x.common").alias("s")).agg(F.sum("x.uses").alias("n")).where(F.col("n") >= COMMON_FROM)
    slot = F.shiftrightunsigned("s", 64 - SLOT_BITS).cast("int")
    slots = common.groupBy(slot.alias("slot")).agg(F.max(F.floor(F.log2("n"))).cast("byte").alias("level")).toPandas()
    table = np.zeros(1 << SLOT_BITS, np.uint8)
    table[slots["slot"].to_numpy(np.int64)] = slots["level"].to_numpy(np.uint8)
    return table


def _first_shingles(batches: Iterator[pa.RecordBatch], commonness: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each class of a slice, the shingles of which a similar set has at least one."""
    for batch in slices(batches):
        done, keys, classes, sizes = set(), [], [], []
        for shingles in _shingle_sets(batch.column("text")):
            if not len(shingles) or (own := _class_of(shingles)) in done:
                continue
            done.add(own)
            n = len(shingles)
            level = commonness[(shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
            keys.append(shingles[np.argsort(level, kind="stable")[:n - -(-UNION * n // SHARED) + 1]])
            classes.append(own)
            sizes.append(n)
        if keys:
            each = [len(k) for k in keys]
            yield pa.RecordBatch.from_pydict({"shingle": np.concatenate(keys).view(np.int64), "class": np.repeat(np.array(classes, np.int64), each),
                                              "n": np.repeat(np.array(sizes, np.int32), each)})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classes that meet at a shingle, from rows sorted by shingle and class.

    ``place`` is a digest of all classes that meet, so shingles of the same classes are one place. Where more
    classes meet than are held at a time, the shingle itself is the place.
    """
    rest, crowded = np.zeros((3, 0), np.int64), None
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(0)
        rows = rows[:, new]
        if crowded is not None:
            more = int(np.searchsorted(rows[0], crowded, "right"))
            yield _meetings(rows[0, :more], rows[:, :more])
            rows = rows[:, more:]
        if rows.shape[1]:
            crowded, last = None, int(np.searchsorted(rows[0], rows[0, -1], "left"))
            yield from _places(rows[:, :last])
            rows = rows[:, last:]
            if rows.shape[1] > MOST_HELD:
                crowded = rows[0, 0]
                yield _meetings(rows[0], rows)
                rows = rows[:, :0]
        rest = rows
    yield from _places(rest)


def _places(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The meetings of whole groups of rows with the same shingle."""
    if rows.shape[1]:
        starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        sizes = np.diff(np.append(starts, rows.shape[1]))
        digests = np.add.reduceat(mixed(rows[1].view(np.uint64)), starts)
        kept = np.repeat(sizes > 1, sizes)
        yield _meetings(np.repeat(mixed(digests).view(np.int64), sizes)[kept], rows[:, kept])


def _meetings(places: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"place": pa.array(places), "class": pa.array(rows[1]), "n": pa.array(rows[2].astype(np.int32))})


def _may_link(n: str, m: str) -> F.Column:
    """Whether sets of these sizes can be similar enough."""
    return (SHARED * F.col(n) >= UNION * F.col(m)) & (SHARED * F.col(m) >= UNION * F.col(n))


def _enough(shared: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    return SHARED * shared >= UNION * (n + m - shared)


def _by_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose bitmaps allow enough overlap."""
    for batch in batches:
        n, m = (batch.column(c).to_numpy().astype(np.int64) for c in ("n", "m"))
        left, right = batch.column("bits").to_pylist(), batch.column("other_bits").to_pylist()
        kept = np.zeros(batch.num_rows, bool)
        widths = np.array([(len(a), len(b)) for a, b in zip(left, right, strict=True)], np.int64).reshape(-1, 2)
        for wide in np.unique(widths, axis=0):
            at = np.flatnonzero((widths == wide).all(1))
            a, b = (np.frombuffer(b"".join([side[k] for k in at]), np.uint64).reshape(len(at), -1) for side in (left, right))
            while a.shape[1] > b.shape[1]:
                a = a[:, :a.shape[1] // 2] | a[:, a.shape[1] // 2:]
            while b.shape[1] > a.shape[1]:
                b = b[:, :b.shape[1] // 2] | b[:, b.shape[1] // 2:]
            most = np.minimum(n[at] - np.bitwise_count(a & ~b).sum(1, dtype=np.int64), m[at] - np.bitwise_count(b & ~a).sum(1, dtype=np.int64))
            kept[at] = _enough(most, n[at], m[at])
        yield batch.select(["a", "b"]).filter(pa.array(kept))


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps of ``width`` words that have every bit of wider ones."""
    while bits.shape[1] > width:
        bits = bits[:, :bits.shape[1] // 2] | bits[:, bits.shape[1] // 2:]
    return bits


def _by_width(block: pa.StructArray) -> list[tuple[np.ndarray, ...]]:
    """Class, size, group and bitmap of a block's members, apart for each width of bitmap."""
    classes, sizes, groups = (block.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("class", "n", "grp"))
    bits = block.field("bits").to_pylist()
    widths = np.array([len(x) // 8 for x in bits])
    return [(classes[at], sizes[at], groups[at], np.frombuffer(b"".join([bits[k] for k in at]), np.uint64).reshape(len(at), -1))
            for at in (np.flatnonzero(widths == w) for w in np.unique(widths))]


def _by_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different groups from two blocks whose bitmaps allow enough overlap."""
    for batch in batches:
        for left, right in zip(batch.column("these"), batch.column("those"), strict=True):
            found = []
            for a, n, group, bits in _by_width(left.values):
                for b, m, other, more in _by_width(right.values):
                    width = min(bits.shape[1], more.shape[1])
                    x, y = _folded(bits, width), _folded(more, width)
                    unseen_x, unseen_y = (size - np.bitwise_count(z).sum(1, dtype=np.int64) for size, z in ((n, x), (m, y)))
                    for k in range(len(a)):
                        at = np.flatnonzero((b > a[k]) & (other != group[k]) & (SHARED * n[k] >= UNION * m) & (SHARED * m >= UNION * n[k]))
                        both = np.bitwise_count(y[at] & x[k]).sum(1, dtype=np.int64)
                        at = at[_enough(both + np.minimum(unseen_x[k], unseen_y[at]), n[k], m[at])]
                        found.append(np.stack([np.full(len(at), a[k]), b[at]]))
            pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _by_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets overlap enough."""
    for batch in batches:
        pairs = [(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(batch.column("x"), batch.column("y"), strict=True)]
        shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs], np.int64)
        n, m = (np.array([len(p[k]) for p in pairs], np.int64) for k in (0, 1))
        yield batch.select(["a", "b"]).filter(pa.array(_enough(shared, n, m)))


def _reader_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The sorted sets of ``classes(class, doc_id)``, read again from the texts of their documents.

    A bitmap of fixed size tells the tasks which texts to skip; it may let some through that aren't asked for.
    """
    slot = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS)
    words = classes.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), {64 - FILTER_BITS}) & 63 AS int))")).alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            asked = table[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
            for part in slices(iter([batch.filter(pa.array(asked == 1))])):
                sets = [s for s in _shingle_sets(part.column("text")) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([_class_of(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["class", "shingles"])

    rows = docs.select(slot.alias("slot"), "text").mapInArrow(read, "class long, shingles array<long>")
    return rows.groupBy("class").agg(F.first("shingles").alias("shingles"))


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b, n, m)`` whose bitmaps allow a link."""
    bits = classes.select("class", "bits")
    with_bits = (pairs.join(bits.withColumnRenamed("class", "a"), "a")
                 .join(bits.select(F.col("class").alias("b"), F.col("bits").alias("other_bits")), "b").select("a", "b", "n", "m", "bits", "other_bits"))
    return with_bits.mapInArrow(_by_bits, "a long, b long")


def _links(likely: DataFrame, classes: DataFrame, docs: DataFrame, store: Callable[[DataFrame, str], DataFrame], label: str) -> DataFrame:
    """Which of the pairs ``likely(a, b)`` link, by the sets themselves."""
    likely = store(likely, f"likely-{label}")
    asked = likely.select(F.col("a").alias("class")).union(likely.select("b")).distinct()
    sets = store(_reader_of(docs, classes.join(asked, "class").select("class", "doc_id")), f"sets-{label}")
    full = (likely.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y"))
    return store(full.mapInArrow(_by_sets, "a long, b long"), f"links-{label}")


def _placed(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``met`` at places where several groups meet, with the group of each class and its ``rank``.

    The largest group ranks first; a class without a link is a group of its own.
    """
    sizes = groups.groupBy("grp").agg(F.count("*").alias("members"))
    rank = F.struct(-F.coalesce("members", F.lit(1)), F.xxhash64("grp"), "grp")
    placed = (met.join(groups.join(sizes, "grp"), "class", "left").withColumn("grp", F.coalesce("grp", "class"))
              .select("place", "class", "n", "grp", rank.alias("rank")))
    several = placed.groupBy("place").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("place")
    return placed.join(several, "place")


def _spans(rows: DataFrame, name: str) -> DataFrame:
    """For each home and band: the range of classes, sizes and groups in ``rows``, and the number of blocks they fill."""
    bits = F.greatest(F.lit(64), F.pow(F.lit(2), F.ceil(F.log2(BITS_EACH * F.col("n")))))
    ranges = [f(c).alias(f"{name}_{f.__name__}_{c}") for c in ("class", "n", "grp") for f in (F.min, F.max)]
    return rows.groupBy("home", "band").agg(*ranges, (1 + F.floor(F.sum(bits) / (8 * BLOCK_BYTES))).alias(f"{name}_blocks"))


def _blocks(members: DataFrame, classes: DataFrame, name: str, other: str) -> DataFrame:
    """``members(home, band, class, n, grp)`` with their bitmaps as arrays of bounded size.

    Blocks are dealt to places of ``BLOCKS_TOGETHER`` blocks of either side, so no place grows with its home.
    """
    place = ["home", "band", "these_at", "those_at"]
    part = F.pmod(F.xxhash64("class"), F.col(f"{name}_blocks"))
    visits = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(f"{other}_blocks") - 1) / BLOCKS_TOGETHER)))
    dealt = members.withColumn("part", part).join(classes.select("class", "bits"), "class").withColumns({f"{name}_at": F.floor(F.col("part") / BLOCKS_TOGETHER), f"{other}_at": visits})
    # Dealt by place, which serves both the blocks and their join.
    return (dealt.select(*place, "part", "class", "n", "grp", "bits").repartition(*place).groupBy(*place, "part")
            .agg(F.collect_list(F.struct("class", "n", "grp", "bits")).alias(name), F.struct(F.min("class").alias("low"), F.max("class").alias("high")).alias(f"{name}_ids"),
                 F.struct(F.min("grp").alias("low"), F.max("grp").alias("high")).alias(f"{name}_groups")).drop("part"))


def _tiles(placed: DataFrame, classes: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Likely links between all classes of ``placed`` that share a shingle and lie in different groups.

    The home of a class is the first-ranking group that it meets. A class asks for the homes and size bands of
    those it meets, and is compared with all that live there. A pair is found from its smaller class. Bitmaps are
    only fetched for classes that can find or be found, by the ranges of classes, sizes and groups on the other side.
    """
    first = placed.groupBy("place").agg(F.min("rank").alias("first"))
    homes = placed.join(first, "place").groupBy("class").agg(F.min("first").getField("grp").alias("home"))
    band = F.floor(F.log("n") / F.log(F.lit(SHARED / UNION)) + 1e-9).cast("int")
    living = store(placed.join(homes, "class").select("place", "class", "n", "grp", "home", band.alias("band")), "living")
    there = living.select("place", "home", "band").distinct()
    near = living.select("place", "class", "n", "grp", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)).alias("band"))
    asked = near.join(there, ["place", "band"]).select("class", "n", "grp", "home", "band").distinct()
    members = living.select("class", "n", "grp", "home", "band").distinct()

    def can_link(name: str) -> F.Column:
        """Whether the ranges of a side hold another group and a size that is near enough."""
        return (((F.col("grp") != F.col(f"{name}_min_grp")) | (F.col("grp") != F.col(f"{name}_max_grp")))
                & (SHARED * F.col("n") >= UNION * F.col(f"{name}_min_n")) & (SHARED * F.col(f"{name}_max_n") >= UNION * F.col("n")))

    asking = store(asked.join(_spans(members, "those"), ["home", "band"]).where(can_link("those") & (F.col("class") < F.col("those_max_class")))
                   .select("class", "n", "grp", "home", "band", "those_blocks"), "asking")
    spans = _spans(asking, "these")
    found = members.join(spans, ["home", "band"]).where(can_link("these") & (F.col("class") > F.col("these_min_class")))
    these = _blocks(asking.join(spans.select("home", "band", "these_blocks"), ["home", "band"]), classes, "these", "those")
    those = _blocks(found.join(asking.select("home", "band", "those_blocks").distinct(), ["home", "band"]), classes, "those", "these")
    useful = (F.col("these_ids.low") < F.col("those_ids.high")) & ((F.col("these_groups.low") < F.col("those_groups.high")) | (F.col("those_groups.low") < F.col("these_groups.high")))
    tiles = these.join(those, ["home", "band", "these_at", "those_at"]).where(useful).select("these", "those")
    return tiles.mapInArrow(_by_tiles, "a long, b long")


def _grouped(links: DataFrame) -> DataFrame:
    """The group of each linked class."""
    return connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v"))).select(F.col("node").alias("class"), F.col("component").alias("grp"))


def similar_documents(docs: DataFrame, work_dir: str) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every text of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id that can be reached over links, the document's own included.
    ``work_dir`` is a new folder shared by all machines.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def store(rows: DataFrame, label: str) -> DataFrame:
        rows.write.parquet(f"{work_dir}/{label}")
        return spark.read.schema(rows.schema).parquet(f"{work_dir}/{label}")

    described = store(docs.mapInArrow(_describe, _SETS), "sets")
    texts = described.where("n_shingles IS NOT NULL").select("doc_id", "n_shingles", "class", "bits")
    classes = texts.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"))
    commonness = _commonness(described)
    first = docs.select("text").mapInArrow(lambda batches: _first_shingles(batches, commonness), "shingle long, class long, n int")
    sorted_ = first.repartition("shingle").sortWithinPartitions("shingle", "class")
    met = store(sorted_.mapInArrow(_shared, "place long, class long, n int").distinct(), "met")

    smallest = met.groupBy("place").agg(F.min(F.struct("n", "class")).alias("least"))
    star = (met.join(smallest, "place").select(F.col("least.class").alias("a"), F.col("class").alias("b"), F.col("least.n").alias("n"), F.col("n").alias("m"))
            .where((F.col("a") != F.col("b")) & _may_link("n", "m")).distinct())
    links = _links(_likely(star, classes), classes, docs, store, "first")
    groups = store(_grouped(links), "groups-first")

    placed = _placed(met, groups)
    chosen = placed.groupBy("place").agg(F.min(F.struct("rank", F.xxhash64("place", "class").alias("any"), "class", "n")).alias("one"))
    star = (placed.join(chosen, "place").where(F.col("grp") != F.col("one.rank.grp"))
            .select(F.col("one.class").alias("a"), F.col("class").alias("b"), F.col("one.n").alias("n"), F.col("n").alias("m")).where(_may_link("n", "m")).distinct())
    links = _links(_likely(star, classes), classes, docs, store, "second")
    groups = store(_grouped(groups.select(F.col("class").alias("a"), F.col("grp").alias("b")).union(links)), "groups-second")

    links = _links(_tiles(_placed(met, groups), classes, store), classes, docs, store, "last")
    groups = store(_grouped(groups.select(F.col("class").alias("a"), F.col("grp").alias("b")).union(links)), "groups")

    reached = texts.select("doc_id", "n_shingles", "class").join(groups, "class", "left").withColumn("grp", F.coalesce("grp", "class"))
    smallest_ids = reached.where("grp IS NOT NULL").groupBy("grp").agg(F.min("doc_id").alias("component_id"))
    return reached.join(smallest_ids, "grp", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
