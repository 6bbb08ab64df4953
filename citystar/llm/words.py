"""Vectorised word hashing over Arrow text columns.

A word is a longest run of bytes that are no separators: by default space, tab, newline, vertical tab,
form feed and carriage return. Words are found and hashed for a whole column at once, without a Python object
for each word; texts are processed in pieces of bounded size, cut between words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All of ASCII but its letters.
NO_LETTERS = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


@functools.cache
def _letter_values(fold_case: bool, seed: int) -> np.ndarray:
    """A random odd number for each byte."""
    values = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i below ``n``."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; no word crosses from one text into the next."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~separators[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(raw))]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True, seed: int = 7) -> np.ndarray:
    """Hash each word from running sums, in pieces that hold whole words. ``fold_case`` treats A-Z as a-z."""
    values = _letter_values(fold_case, seed)
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        stop = max(k + 1, int(np.searchsorted(ends, starts[k] + PIECE_BYTES, "right")))
        low, high = starts[k], ends[stop - 1]
        up, down = _powers_of_base(max(PIECE_BYTES, int(high - low)) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[raw[low:high]] * up[:high - low], out=sums[1:])
        a, b = starts[k:stop] - low, ends[k:stop] - low
        out[k:stop] = (sums[b] - sums[a]) * down[a]
        k = stop
    return mixed(out)


def hashed_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, A-Z as a-z, and where each text's words begin (one more entry at the end)."""
    raw, offsets = text_bytes(column)
    starts, ends = word_spans(raw, offsets, separators)
    return span_hashes(raw, starts, ends), np.searchsorted(starts, offsets, "left")


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice hold about ``most_bytes`` (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text).cast(pa.large_string()).fill_null("")
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        k = 0
        while k < len(column):
            stop = max(k + 1, int(np.searchsorted(at, at[k] + most_bytes, "right")) - 1)
            yield batch.slice(k, stop - k)
            k = stop
