"""Personal data in whole texts: fixed patterns, and more spans from a conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers that pass their checks. A
linear-chain conditional random field over the shapes of words (digits, dots, signs) adds what looks
like one of these and fails a check or is written otherwise, such as a card number with a typing error.
It is trained from a small table of labelled words and decoded with the Viterbi algorithm in numpy.

Null and empty texts have no spans. Repeated rows are treated alike; an empty table gives no rows. Without
labelled words the model adds nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.llm.folds import bounded_sample
from citystar.llm.words import slices, text_bytes, word_spans

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Patterns that begin with a run of characters, and what such a run begins after: from within a run they match no better than from
#: its start, and trying would take the square of its length.
_RUN_STARTS = {"email": re.compile("(?<![A-Za-z0-9._%+-])" + PATTERNS["email"].pattern), "ip": re.compile("(?<![0-9])" + PATTERNS["ip"].pattern)}
_DIGIT = re.compile("[0-9]")
#: Digits that a span found by the model alone must have; a year looks like a part of a card number.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}
#: Documents that labelled words come from, and words on each side of a labelled one.
MOST_LABELLED_DOCUMENTS = 1_000
CONTEXT = 5
#: Bound of the weight of a step from one label to the next.
_MOST_STEP = 1.5

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: str, found: str, checked: bool) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return not checked or all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in found.split(".")))
    digits = "".join(_DIGIT.findall(found))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 12 <= len(digits) <= 19 and (not checked or _luhn(digits))


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    """The pattern's matches, leftmost first and without overlap, in time that grows with the text's length."""
    if kind not in _RUN_STARTS:
        yield from PATTERNS[kind].finditer(text)
        return
    at = 0
    # The rest of a run that the last match ended in counts as a run.
    while found := at and PATTERNS[kind].match(text, at) or _RUN_STARTS[kind].search(text, at):
        yield found
        at = found.end()


def pattern_spans(text: str, checked: bool = True) -> list[Span]:
    """Matches of the patterns by start and kind; ``checked`` drops those that fail a checksum or range."""
    spans = []
    for order, kind in enumerate(PATTERNS):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        spans += [(m.start(), order, m.end(), kind) for m in _matches(kind, text) if _valid(kind, m[0], checked)]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def united(spans: list[Span]) -> list[Span]:
    """Spans that overlap as one, by start; it has the kind of the longest among them."""
    out: list[Span] = []
    longest = 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))):
        if not out or start >= out[-1][1]:
            out.append((start, end, kind))
            longest = end - start
            continue
        first, last, its_kind = out[-1]
        out[-1] = first, max(last, end), kind if end - start > longest else its_kind
        longest = max(longest, end - start)
    return out


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


# Word shapes. A shape is a number with one digit for each feature.

_FEATURES = (7, 5, 2, 2, 2, 2, 2)
_SHAPES = int(np.prod(_FEATURES))
_CLASSES = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "digits": b"0123456789", "dots": b".", "at": b"@", "plus": b"+", "brackets": b"()", "dash": b"-",
    "letters": b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"}.items()}


def word_shapes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Shape of each word: digits and dots by number, and which signs and letters there are."""
    if not len(starts):
        return np.zeros(0, np.int64)

    def count(name: str) -> np.ndarray:
        at = np.flatnonzero(_CLASSES[name][raw])
        return np.searchsorted(at, ends) - np.searchsorted(at, starts)

    digits, shape = count("digits"), np.zeros(len(starts), np.int64)
    values = [np.searchsorted([1, 3, 5, 9, 12, 20], digits, "right"), np.minimum(count("dots"), 4),
              *[count(name) > 0 for name in ("at", "plus", "brackets", "dash", "letters")]]
    for size, value in zip(_FEATURES, values, strict=True):
        shape = shape * size + value
    return shape


def _attributes() -> np.ndarray:
    """For each shape, its attributes as zeros and ones."""
    values = np.stack(np.unravel_index(np.arange(_SHAPES), _FEATURES), axis=1)
    return np.concatenate([values[:, [k]] == np.arange(size) for k, size in enumerate(_FEATURES)], axis=1).astype(float)


@dataclass
class Chain:
    """Scores of each label for each shape, and of each step between labels. Label 0 is no personal data."""

    emissions: np.ndarray
    steps: np.ndarray

    def decode(self, shapes: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The best labels for the words of many texts; ``text`` tells which text a word is in.

        A word whose score for label 0 leads by more than any two steps can change has label 0 on every best
        path. The chain is cut there, and the short rests are decoded side by side.
        """
        labels = np.zeros(len(shapes), np.int8)
        lead = self.emissions[:, 0] - self.emissions[:, 1:].max(1)
        open_ = np.flatnonzero((lead <= 2 * np.ptp(self.steps))[shapes])
        if not len(open_):
            return labels
        new = np.ones(len(open_), bool)
        new[1:] = (np.diff(open_) > 1) | (np.diff(text[open_]) > 0)
        first = np.flatnonzero(new)
        lengths = np.diff(np.append(first, len(open_)))
        by_length = np.argsort(-lengths, kind="stable")
        first, lengths = first[by_length], lengths[by_length]
        emitted = self.emissions[shapes[open_]]
        back = np.zeros((len(open_), len(self.steps)), np.int8)
        best = self.steps[0] + emitted[first]
        for t in range(1, int(lengths[0])):
            n = int(np.searchsorted(-lengths, -t, "left"))
            ways = best[:n, :, None] + self.steps
            back[first[:n] + t] = ways.argmax(1)
            best[:n] = ways.max(1) + emitted[first[:n] + t]
        label = (best + self.steps[:, 0]).argmax(1)
        for t in range(int(lengths[0]) - 1, -1, -1):
            n = int(np.searchsorted(-lengths, -t, "left"))
            at = first[:n] + t
            labels[open_[at]] = label[:n]
            label[:n] = back[at, label[:n]]
        return labels


def fit(shapes: np.ndarray, labels: np.ndarray, times: np.ndarray, rounds: int = 300, rate: float = 0.1) -> Chain:
    """Fit by gradient ascent of the likelihood. Rows are runs of words of equal length that occur ``times`` times; label -1 is padding."""
    n = len(KINDS) + 1
    weights, steps, attributes = np.zeros((sum(_FEATURES), n)), np.zeros((n, n)), _attributes()
    if not len(shapes):
        return Chain(np.eye(1, n).repeat(_SHAPES, 0) * 100, steps)
    real, truth = labels >= 0, np.eye(n)[np.maximum(labels, 0)]
    features = attributes[shapes] * real[..., None]
    pairs = real[:, 1:] & real[:, :-1]
    length, parts = shapes.shape[1], times / times.sum()
    squares = [np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)]
    for _ in range(rounds):
        local = np.exp(np.clip(features @ weights, -30, 30))
        move = np.exp(steps)
        alpha, beta = np.empty_like(local), np.ones_like(local)
        alpha[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            alpha[:, t] = (alpha[:, t - 1] @ move) * local[:, t]
            alpha[:, t] /= alpha[:, t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            beta[:, t] = (beta[:, t + 1] * local[:, t + 1]) @ move.T
            beta[:, t] /= beta[:, t].sum(1, keepdims=True)
        marginal = alpha * beta
        marginal /= marginal.sum(2, keepdims=True)
        joint = alpha[:, :-1, :, None] * move * (local * beta)[:, 1:, None, :]
        joint /= joint.sum((2, 3), keepdims=True)
        slopes = (np.einsum("rtf,rtl->fl", features, (truth - marginal) * parts[:, None, None]) - 1e-4 * weights,
                  ((np.einsum("rtk,rtl->rtkl", truth[:, :-1], truth[:, 1:]) - joint) * (pairs * parts[:, None])[..., None, None]).sum((0, 1)))
        for value, slope, square in zip((weights, steps), slopes, squares, strict=True):
            square *= 0.95
            square += 0.05 * slope ** 2
            value += rate * slope / np.sqrt(square)
        np.clip(steps, -_MOST_STEP, _MOST_STEP, out=steps)
    return Chain(attributes @ weights, steps)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in its text, the word's text, and its shape."""
    raw, offsets = text_bytes(column)
    starts, ends = word_spans(raw, offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    return starts - offsets[text], ends - offsets[text], text, word_shapes(raw, starts, ends)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words around each one with a digit or an at sign, labelled by the patterns without their checks."""
    for batch in slices(batches):
        starts, ends, text, shapes = _words(batch.column("text"))
        labels = np.zeros(len(starts), np.int64)
        bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
        for k, value in enumerate(batch.column("text").to_pylist()):
            low, high = bounds[k], bounds[k + 1]
            for start, end, kind in pattern_spans(value or "", checked=False):
                a, b = (len(value[:x].encode()) for x in (start, end))
                inside = slice(low + np.searchsorted(ends[low:high], a, "right"), low + np.searchsorted(starts[low:high], b, "left"))
                labels[inside] = KINDS.index(kind) + 1
        digits, _, at_signs, *_ = np.unravel_index(shapes, _FEATURES)
        rows = np.flatnonzero((digits > 0) | (at_signs > 0))[:, None] + np.arange(-CONTEXT, CONTEXT + 1)
        kept = (rows >= 0) & (rows < len(text))
        rows = np.clip(rows, 0, max(0, len(text) - 1))
        kept &= text[rows] == text[rows[:, [CONTEXT]]]
        yield pa.RecordBatch.from_arrays([pa.array(list(v), pa.list_(pa.int64())) for v in (shapes[rows], np.where(kept, labels[rows], -1))], ["shapes", "labels"])


def labelled_words(docs: DataFrame, most: int = MOST_LABELLED_DOCUMENTS) -> DataFrame:
    """A small table to learn from: ``(shapes, labels)`` for words near digits in at most ``most`` documents."""
    chosen = bounded_sample(docs.where(F.col("text").rlike("[0-9@]")).select("doc_id"), most).distinct()
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(_labelled, "shapes array<long>, labels array<long>")


def train(labelled: DataFrame, most: int = 5_000) -> Chain:
    """Fit the chain to at most ``most`` distinct rows of a table like that of ``labelled_words``, weighted by how often they occur."""
    rows = labelled.groupBy("shapes", "labels").agg(F.count("*").alias("times")).orderBy(F.xxhash64("shapes", "labels")).limit(most).toPandas()
    return fit(*[np.array(rows[c].tolist(), np.int64).reshape(len(rows), -1) for c in ("shapes", "labels")], rows["times"].to_numpy(float))


def _added(value: str, found: list[tuple[int, int, int]], base: list[Span]) -> list[Span]:
    """Spans of labelled words (byte start, byte end, label), without outer signs and what meets a base span."""
    runs: list[list[int]] = []
    for start, end, label in found:
        if runs and label in (3, 4) and runs[-1][2] == label and start - runs[-1][1] == 1:
            runs[-1][1] = end
        else:
            runs.append([start, end, label])
    data, spans = value.encode(), []
    for start, end, label in runs:
        match = re.search(r"[+(]*\w(?:.*\w)?", data[start:end].decode(), re.DOTALL)
        if match:
            before = len(data[:start].decode())
            a, b = before + match.start(), before + match.end()
            kind = KINDS[label - 1]
            if len(_DIGIT.findall(match[0])) >= LEAST_DIGITS[kind] and not any(a < e and s < b for s, e, _ in base):
                spans.append((a, b, kind))
    return spans


def find(docs: DataFrame, chain: Chain, replace: bool = False) -> DataFrame:
    """Find personal data in every text of ``docs``.

    Returns ``doc_id``, the number of pattern matches of each kind, ``base_sha256`` of those matches and all
    ``spans`` as ``kind:start:end`` in code points. With ``replace`` it returns the columns of ``docs`` instead, with each
    span in ``text``, or union of overlapping ones, replaced by its kind in angle brackets and ``n_chars``, if there, brought in line.
    """

    def spans(batch: pa.RecordBatch) -> Iterator[tuple[str | None, list[Span], list[Span]]]:
        starts, ends, text, shapes = _words(batch.column("text"))
        labels = chain.decode(shapes, text)
        hits = np.flatnonzero(labels)
        bounds = np.searchsorted(text[hits], np.arange(batch.num_rows + 1))
        for k, value in enumerate(batch.column("text").to_pylist()):
            base = pattern_spans(value) if value else []
            own = hits[bounds[k]:bounds[k + 1]]
            found = list(zip(starts[own].tolist(), ends[own].tolist(), labels[own].tolist(), strict=True))
            yield value, base, _added(value, found, base) if found else []

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for _, base, more in spans(batch):
                kinds = [kind for _, _, kind in base]
                every = sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(as_text(base).encode()).hexdigest(), as_text(every)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c) for c in zip(*rows, strict=True)]], names)

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for value, base, more in spans(batch):
                for start, end, kind in reversed(united(base + more)):
                    value = f"{value[:start]}<{kind}>{value[end:]}"
                texts.append(value)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type))

    names = ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"]
    if replace:
        out = docs.mapInArrow(replaced, docs.schema)
        return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
    schema = "doc_id long, " + ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(reported, schema)
