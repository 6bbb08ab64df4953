"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms (runs of letters, without case). Besides a weight, each term has a short
vector, and the products of the vectors add what two terms mean together, such as an insult next to a
mention of a group. Only terms whose share of toxic texts clearly differs from chance have weights; else the
small weights of a long text's many usual words would add up. Terms that are harmless alone have vectors if they
form a pair that is toxic more often than chance allows, in texts that the single terms don't explain.

Null and empty texts have no terms and get the score of the intercept. Repeated rows are scored alike;
rows without a label are not learnt from; an empty table gives no rows. If there is nothing to learn
from, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.llm.folds import bounded_sample, held_out
from citystar.llm.words import NO_LETTERS, hashed_words, slices

BUCKETS = 1 << 20
FACTORS = 4
MOST_LABELLED = 20_000
#: Training texts that must share a term, and standard errors by which its toxic ones must differ from the average.
LEAST_TEXTS = 3
CLEAR_DIFFERENCE = 4.0
#: Chance that any pair of harmless terms is taken for a toxic one; terms and texts that are compared at once.
FALSE_PAIR = 0.01
TERMS_AT_ONCE, TEXTS_AT_ONCE = 1_000, 1_000


@dataclass
class Machine:
    """Intercept, and for each known term its bucket, weight and factors."""

    intercept: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Probabilities for ``n`` texts, given pairs of text and place of a term in ``terms``."""
        total = self.intercept + np.bincount(text, self.weights[term], n)
        for f in self.factors.T:
            total += 0.5 * (np.bincount(text, f[term], n) ** 2 - np.bincount(text, f[term] ** 2, n))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _terms(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and term bucket, or of text and place, where ``known`` maps buckets to places or -1."""
    hashes, at = hashed_words(column, NO_LETTERS)
    text = np.repeat(np.arange(len(column)), np.diff(at))
    term = (hashes >> np.uint64(44)).astype(np.int64)
    if known is not None:
        term = known[term]
        text, term = text[term >= 0], term[term >= 0]
    pairs = np.unique(text * BUCKETS + term)
    return pairs // BUCKETS, pairs % BUCKETS


def _labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        text, term = _terms(batch.column("text"))
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
        terms = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(term, pa.int32()))
        yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "terms": terms})


def _places(terms: list[np.ndarray], known: np.ndarray) -> list[np.ndarray]:
    """For each text, the places in ``known`` of those of its terms that are there."""
    place = np.full(BUCKETS, -1)
    place[known] = np.arange(len(known))
    return [p[p >= 0] for p in (place[t] for t in terms)]


def _paired(terms: list[np.ndarray], toxic: np.ndarray, machine: Machine) -> np.ndarray:
    """Terms of the pairs that are clearly toxic together, judged by the texts that ``machine`` doesn't find toxic.

    A pair counts if the Chernoff bound of its number of toxic texts, times the number of pairs, is below ``FALSE_PAIR``.
    """
    rows = _places(terms, machine.terms)
    score = machine.score(np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows), len(rows))
    open_ = np.flatnonzero(score < 0.5)
    open_ = open_[np.argsort(-toxic[open_], kind="stable")]
    n_toxic = int(toxic[open_].sum())
    if not 0 < n_toxic < len(open_):
        return np.zeros(0, np.int64)
    share, terms = n_toxic / len(open_), [terms[k] for k in open_]
    frequent = np.count_nonzero(np.bincount(np.concatenate(terms), minlength=BUCKETS) >= LEAST_TEXTS)
    needed = 2 * np.log(max(1, frequent)) - np.log(FALSE_PAIR)
    least = max(LEAST_TEXTS, needed / -np.log(share))
    known = np.flatnonzero(np.bincount(np.concatenate(terms[:n_toxic]), minlength=BUCKETS) >= least)
    rows, found = _places(terms, known), np.zeros(len(known), bool)
    for first in range(0, len(known), TERMS_AT_ONCE):
        both = np.zeros((2, min(TERMS_AT_ONCE, len(known) - first), len(known) - first), np.float32)
        for kind, part in enumerate((rows[:n_toxic], rows[n_toxic:])):
            for k in range(0, len(part), TEXTS_AT_ONCE):
                there = np.zeros((len(part[k:k + TEXTS_AT_ONCE]), len(known)), np.float32)
                for text, own in zip(there, part[k:k + TEXTS_AT_ONCE], strict=True):
                    text[own] = 1
                both[kind] += there[:, first:first + TERMS_AT_ONCE].T @ there[:, first:]
        one, other = np.nonzero(np.triu(both[0] >= least, 1))
        bad, good = both[:, one, other].astype(float)
        part = bad / (bad + good)
        evidence = bad * np.log(part / share) + good * np.log(np.maximum(1 - part, 1e-9) / (1 - share))
        clear = (part > share) & (evidence > needed)
        found[first + one[clear]] = found[first + other[clear]] = True
    return known[found]


def fit(terms: list[np.ndarray], toxic: np.ndarray) -> Machine:
    """Fit to texts, given as sets of terms, first with the terms that are telling alone, then with those of toxic pairs too."""
    if not len(terms):
        return Machine(0.0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, FACTORS)))
    share = np.clip(toxic.mean(), 0.001, 0.999)
    texts = np.bincount(np.concatenate(terms), minlength=BUCKETS)
    bad = np.bincount(np.concatenate(terms), np.repeat(toxic, [len(t) for t in terms]), BUCKETS)
    alone = np.flatnonzero((texts >= LEAST_TEXTS) & (np.abs(bad - share * texts) > CLEAR_DIFFERENCE * np.sqrt(share * (1 - share) * texts)))
    machine = _fitted(terms, toxic, alone, alone)
    known = np.union1d(alone, _paired(terms, toxic, machine))
    return _fitted(terms, toxic, known, alone) if len(known) > len(alone) else machine


def _fitted(terms: list[np.ndarray], toxic: np.ndarray, known: np.ndarray, weighted: np.ndarray, epochs: int = 12, rate: float = 0.1, decay: float = 1e-4) -> Machine:
    """Fit factors of the ``known`` terms and weights of the ``weighted`` ones by mini-batches with adaptive steps."""
    rng = np.random.default_rng(0)
    share = np.clip(toxic.mean(), 0.001, 0.999)
    rows, has_weight = _places(terms, known), np.isin(known, weighted)
    machine = Machine(float(np.log(share / (1 - share))), known, np.zeros(len(known)), rng.normal(0, 0.01, (len(known), FACTORS)))
    parameters = np.column_stack([machine.weights, machine.factors])
    squares, square = np.full_like(parameters, 1e-6), 1e-6
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(rows)), -(-len(rows) // 64)):
            term = np.concatenate([rows[k] for k in chosen])
            text = np.repeat(np.arange(len(chosen)), [len(rows[k]) for k in chosen])
            machine.weights, machine.factors = parameters[:, 0], parameters[:, 1:]
            error = machine.score(text, term, len(chosen)) - toxic[chosen]
            sums = np.column_stack([np.bincount(text, f[term], len(chosen)) for f in machine.factors.T])
            each = np.column_stack([error[text] * has_weight[term], error[text, None] * (sums[text] - machine.factors[term])])
            touched, inverse = np.unique(term, return_inverse=True)
            slope = np.column_stack([np.bincount(inverse, e, len(touched)) for e in each.T]) / len(chosen) + decay * parameters[touched]
            squares[touched] += slope ** 2
            parameters[touched] -= rate * slope / np.sqrt(squares[touched])
            square += error.mean() ** 2
            machine.intercept -= rate * error.mean() / np.sqrt(square)
    machine.weights, machine.factors = parameters[:, 0].copy(), parameters[:, 1:].copy()
    return machine


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Machine:
    """Learn from at most ``most`` documents with a ``toxic`` label of 0 or 1 that aren't held out."""
    rows = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "toxic")
    texts = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(rows, most)), "doc_id").select("toxic", "text")
    learnt = texts.mapInArrow(_labelled_terms, "toxic int, terms array<int>").toArrow()
    terms = learnt.column("terms").combine_chunks()
    return fit([t.values.to_numpy() for t in terms], learnt.column("toxic").to_numpy().astype(float))


def score_texts(docs: DataFrame, machine: Machine) -> DataFrame:
    """``(doc_id, score)`` for every text of ``docs(doc_id, text)``: how likely it is toxic."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.full(BUCKETS, -1)
        known[machine.terms] = np.arange(len(machine.terms))
        for batch in slices(batches):
            text, term = _terms(batch.column("text"), known)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": machine.score(text, term, batch.num_rows)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")
