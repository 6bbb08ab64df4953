"""Runs: stretches of text whose words repeat with a period, like boilerplate pasted over and over.

A run is a stretch of consecutive words with smallest period q, so words q apart are identical, of at least twice
that length, which no neighbouring word extends. Each text is searched in its own row:

* Short periods are checked at every q-th word, as a run holds two such words in a row.
* Longer ones go by scale: for periods from 3 to 6 times a power of two t, words are selected by the hashes of the
  t words from each on (a string synchronising set): a word belongs to the set if the least hash among it and the t words
  after it is its own or the last one's. Equal surroundings select equal words, so a run repeats its selected words one
  period later. Two selected words with equal hashes propose their distance as a period.
* Stretches of t words that have a tiny period themselves would select too many words and are left out there. They are known
  from smaller scales, and where two of them meet, their offsets supply the periods that the selected words miss.

Every proposal is extended word by word before it counts, so hashes decide where to look but never what is found.

Null and empty texts and texts of fewer than 12 words have no runs; repeated rows are treated alike; an empty table gives no rows.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citystar.llm.words import mixed, slices

LEAST_WORDS = 12
WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
FIRST_SCALE = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _extend(words: np.ndarray, i: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``i`` and ``i + period`` in which words ``period`` apart are equal; empty if those two differ."""
    def agreeing(a: np.ndarray, b: np.ndarray) -> int:
        done, step = 0, 64
        while done < len(a):
            differs = np.flatnonzero(a[done:done + step] != b[done:done + step])
            if len(differs):
                return done + int(differs[0])
            done, step = done + step, step * 4
        return len(a)

    right = agreeing(words[i:len(words) - period], words[i + period:])
    if not right:
        return i, i
    left = agreeing(words[:i][::-1], words[period:i + period][::-1])
    return i - left, i + right + period


class _Runs:
    """Runs found so far, by their extent; of several periods the smallest counts."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.period: dict[tuple[int, int], int] = {}
        self._covered: dict[int, list[tuple[int, int]]] = {}

    def propose(self, i: int, period: int, least: int) -> None:
        """Keep the run with this period around word ``i`` if it has ``least`` words and two periods."""
        last = self._covered.setdefault(period, [])
        if last and last[-1][0] <= i and i + period < last[-1][1]:
            return
        start, end = _extend(self.words, i, period)
        if end - start >= max(least, 2 * period):
            last.append((start, end))
            if period < self.period.get((start, end), end):
                self.period[start, end] = period

    def periodic(self, most_period: int, least: int) -> list[tuple[int, int, int]]:
        """Stretches of at least ``least`` words with a period of at most ``most_period``, by start."""
        return sorted((s, e, p) for (s, e), p in self.period.items() if p <= most_period and e - s >= least)


def _short_periods(runs: _Runs, below: int) -> None:
    """Find the runs with periods under ``below``, and stretches of 4 equal words or 8 with period 2, which larger scales need."""
    words = runs.words
    for period in range(1, min(below, len(words) // 2 + 1)):
        least = {1: 4, 2: 8}.get(period, max(LEAST_WORDS, 2 * period))
        step = max(1, least - period)  # so many words in a row equal those one period on
        at = np.arange(step - 1, len(words) - period, step)
        for i in at[words[at] == words[at + period]].tolist():
            runs.propose(i, period, least)


def _block_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of twice as many words from each word on, given those of ``size``."""
    return mixed(hashes[:-size] * _ODD + hashes[size:]) if len(hashes) > size else hashes[:0]


def _synchronised(hashes: np.ndarray, scale: int, left_out: list[tuple[int, int, int]]) -> np.ndarray:
    """The selected words of one scale; those in ``left_out`` stretches can't have the least hash."""
    ranks = hashes.copy()
    top = np.uint64(2**64 - 1)
    for start, end, _ in left_out:
        ranks[start:end - scale + 1] = top
    if len(ranks) <= scale:
        return np.zeros(0, np.int64)
    least, width = ranks, 1
    while width * 2 <= scale + 1:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    rest = scale + 1 - width
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    ends = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero((least == ends) & (least < top))


def _equal_contexts(runs: _Runs, hashes: np.ndarray, scale: int, selected: np.ndarray, low: int, high: int) -> None:
    """Propose the distance of each two selected words with equal hashes, if it lies from ``low`` to below ``high``."""
    order = selected[np.lexsort((selected, hashes[selected]))]
    key, lag = hashes[order], 1
    near = np.arange(len(order))
    while len(near):
        near = near[near + lag < len(order)]
        distance = order[near + lag] - order[near]
        same = (key[near] == key[near + lag]) & (distance < high)
        near, distance = near[same], distance[same]
        fits = distance >= low
        for i, period in sorted(zip(order[near[fits]].tolist(), distance[fits].tolist())):
            runs.propose(i, period, LEAST_WORDS)
        lag += 1


def _meeting_stretches(runs: _Runs, stretches: list[tuple[int, int, int]], low: int, high: int) -> None:
    """Propose the periods of runs that are two stretches of the same tiny period with a fault between them."""
    words = runs.words
    touching = ((one, other) for k, one in enumerate(stretches) for other in itertools.takewhile(lambda s: s[0] <= one[1], stretches[k + 1:k + 9]))
    for (start, end, tiny), (next_start, next_end, next_tiny) in touching:
        if tiny != next_tiny:
            continue
        root = words[next_start:next_start + tiny]
        for turn in range(tiny):
            at = end - tiny - turn
            if at >= start and np.array_equal(words[at:at + tiny], root):
                first = next_start - at
                for period in range(first + -(-max(0, low - first) // tiny) * tiny, min(high, end - start + tiny, next_end - next_start + tiny), tiny):
                    if next_start - period >= 0:
                        runs.propose(next_start - period, period, LEAST_WORDS)
                break


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a text as ``(start, length, period)``, by start, then period; ``words`` holds equal numbers for equal words."""
    if len(words) < LEAST_WORDS:
        return []
    runs = _Runs(words)
    _short_periods(runs, 3 * FIRST_SCALE)
    hashes, size, scale = mixed(words.astype(np.uint64) + _ODD), 1, FIRST_SCALE
    while 6 * scale <= len(words):
        while size < scale:
            hashes, size = _block_hashes(hashes, size), size * 2
        stretches = runs.periodic(scale // 3, scale)
        selected = _synchronised(hashes, scale, stretches)
        _equal_contexts(runs, hashes, scale, selected, 3 * scale, 6 * scale)
        _meeting_stretches(runs, stretches, 3 * scale, 6 * scale)
        scale *= 2
    return sorted((s, e - s, p) for (s, e), p in runs.period.items() if e - s >= LEAST_WORDS)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, found, collapsed = [], [], []
        for text in batch.column("text").to_pylist():
            words = WORD.findall(text or "")
            numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
            runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                words = [words[k] for k in np.flatnonzero(kept).tolist()]
            sizes.append(len(runs))
            found += runs
            collapsed.append(" ".join(words))
        fields = [pa.array([run[k] for run in found], pa.int64()) for k in range(3)]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), lists, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Every text's ``runs`` of 12 words or more, and the text ``collapsed`` to the first period of each run.

    ``runs`` are ``(start, length, period)`` in words, by start, then period; ``collapsed`` joins the words that stay with
    single spaces.
    """
    return docs.select("doc_id", "text").mapInArrow(_search, SCHEMA)
