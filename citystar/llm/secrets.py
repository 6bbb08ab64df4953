"""Secrets in texts: known forms by pattern, and unknown ones by the entropy of what looks like a key.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Any other long run of key
characters is a candidate: a window slides over it, and where the Shannon entropy of the characters in the window
reaches the least value of the candidate's character class, the candidate is reported. All steps are built-in
DataFrame expressions; a text stays in its row, so nothing is shuffled.

Positions count code points from 0, ends excluded. Null and empty texts have no spans; repeated rows are judged
alike; an empty table gives no rows. A candidate that begins before a pattern's match may overlap it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms: pattern, the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    # Whole runs only: a shorter one is never looked at twice.
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
ENTROPY = "entropy"
KINDS = [*PATTERNS, ENTROPY]
#: Characters of keys in base64 and its variant for addresses, in the order of their counts.
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}"
#: Character classes, the first that fits counts, and the least bits a character of a suspicious window. Others are never suspicious.
CLASSES = {
    r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$": 3.1,
    r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])": 3.85,
    r"^(?=.*[0-9])(?=.*[A-Za-z])": 3.65,
}
#: Forms that look random but are public: UUIDs, digests of published files, and paths made of words and numbers.
ALLOWED = [
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"^[/_-]?([A-Za-z]?[a-z]*[0-9]{0,4}[/_-])+[A-Za-z]?[a-z]*[0-9]{0,4}$",
]
_BLOCK = 256


def running_sums(values: Column) -> Column:
    """Sums of an array's elements up to each one; built in blocks, so that long arrays aren't copied for each element."""
    append = lambda total, v: F.struct((total["sum"] + v).alias("sum"), F.concat(total["all"], F.array(total["sum"] + v)).alias("all"))
    sums = lambda part: F.aggregate(part, F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("all")), append, lambda t: t["all"])
    blocks = F.when(F.size(values) > 0, F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")),
                                                    lambda b: sums(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))))
    before = lambda parts: F.concat(F.array(F.lit(0).cast("long")), sums(F.transform(parts, lambda p: F.element_at(p, -1))))
    shifted = lambda parts: F.flatten(F.zip_with(parts, F.slice(before(parts), F.lit(1), F.size(parts)), lambda part, low: F.transform(part, lambda v: v + low)))
    return F.coalesce(shifted(blocks), F.array().cast("array<bigint>"))


def matches(docs: DataFrame, pattern: str, group: int, name: str, text: str = "text") -> DataFrame:
    """Add ``name``: every match of ``pattern`` from left to right, as ``(start, end, value)`` of its ``group``.

    A match's place follows from the lengths of all matches and of the text between them.
    """
    has_one = F.col(text).rlike(pattern)
    found = docs.withColumns({
        "_gaps": F.when(has_one, F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))),
        "_lengths": F.when(has_one, F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.length(m))),
        "_values": F.when(has_one, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))})
    steps = F.zip_with(F.slice("_gaps", F.lit(1), F.size("_lengths")), "_lengths", lambda gap, length: (gap + length).cast("long"))
    ends = found.withColumn("_steps", steps).withColumn("_ends", F.when(F.col("_steps").isNotNull(), running_sums(F.col("_steps"))))
    placed = F.transform("_ends", lambda end, k: F.struct((end - F.get("_lengths", k)).alias("start"), end.alias("end"), F.get("_values", k).alias("value")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return ends.withColumn(name, F.coalesce(placed, none)).drop("_gaps", "_lengths", "_values", "_steps", "_ends")


def _weight(n: Column) -> Column:
    """``n * log2(n)``, 0 for 0."""
    return F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))


def highest_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of ``WINDOW`` characters; null for shorter values.

    The window moves by one character at a time: one count rises, one falls, and the sum over all counts changes by
    these two only.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(KEY_CHARACTERS), c) - 1)
    start = F.struct(F.array_repeat(F.lit(0), len(KEY_CHARACTERS)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(math.inf).alias("least"))

    def move(codes: Column, state: Column, i: Column) -> Column:
        comes, goes = F.get(codes, i), F.coalesce(F.get(codes, i - WINDOW), F.lit(-1))
        more, fewer = F.get(state["counts"], comes), F.get(state["counts"], goes)
        rise, fall = _weight(more + 1) - _weight(more), F.when(goes >= 0, _weight(fewer - 1) - _weight(fewer)).otherwise(F.lit(0.0))
        total = F.when(comes == goes, state["sum"]).otherwise(state["sum"] + rise + fall)
        counts = F.transform(state["counts"], lambda n, k: n + (k == comes).cast("int") - (k == goes).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("sum"), F.when(i >= WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    places = F.sequence(F.lit(0), F.length(value) - 1)
    best = F.transform(F.array(codes), lambda c: F.aggregate(places, start, lambda state, i: move(c, state, i), lambda state: state["least"]))
    return F.when(F.length(value) >= WINDOW, F.lit(math.log2(WINDOW)) - F.get(best, 0) / WINDOW)


def suspicious(value: Column, classes: dict[str, float] | None = None, allowed: list[str] | None = None) -> Column:
    """Whether a candidate's entropy reaches its character class's least value and no allowed form explains it."""
    least = F.lit(None).cast("double")
    for pattern, bits in reversed((CLASSES if classes is None else classes).items()):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    explained = F.lit(False)
    for pattern in ALLOWED if allowed is None else allowed:
        explained |= value.rlike(pattern)
    return F.when(least.isNotNull() & ~explained, highest_entropy(value) >= least).otherwise(F.lit(False))


def find_secrets(docs: DataFrame, classes: dict[str, float] | None = None, allowed: list[str] | None = None) -> DataFrame:
    """Every text's secrets: ``(doc_id, spans)``, spans as ``(start, kind, end, value)`` by start, then kind.

    ``kind`` is a position in ``KINDS``. ``classes`` and ``allowed`` replace the entropy limits and the allowed forms.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    span = lambda kind: lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), m["value"].alias("value"))
    for kind, (pattern, group, least) in PATTERNS.items():
        found = matches(found, pattern, group, kind)
        found = found.withColumn(kind, F.transform(F.filter(kind, lambda m: F.length(m["value"]) >= least), span(kind)))
    # What a pattern matches is passed over; only runs between such matches are candidates.
    known = "|".join(pattern.replace("([", "(?:[") for pattern, _, _ in PATTERNS.values())
    found = matches(found, f"{known}|({CANDIDATE})", 1, ENTROPY)
    keep = lambda m: (F.length(m["value"]) > 0) & suspicious(m["value"], classes, allowed)
    found = found.withColumn(ENTROPY, F.transform(F.filter(ENTROPY, keep), span(ENTROPY)))
    return found.select("doc_id", F.array_sort(F.concat(*KINDS)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
