"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's likelihood is
the sum over all ways to cut it into pieces, found by a forward pass; a text's is the product over its
words. The probabilities are learnt by expectation-maximisation from words with a known language.
Numpy runs the passes for all distinct words of a batch with the same length together.

Words are runs of letters and non-ASCII characters. Long ones, such as whole clauses in a script without
spaces, are cut into parts of 24 characters. Each language learns from its own sample of documents and words,
so that neither a rare one nor one with few repeated words is crowded out. A text that is null or has
no letter gets ``und`` and score 0, as does every text if there is nothing to learn from. Repeated rows are
judged alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystar.llm.folds import held_out
from citystar.llm.tokens import forget_encoders
from citystar.llm.words import NO_LETTERS, slices, span_hashes, text_bytes, word_spans

#: Documents and distinct words that each language is learnt from.
MOST_DOCUMENTS = 4_000
MOST_WORDS = 100_000
MOST_TOGETHER = 1_000
LONGEST_PART = 24
LONGEST_PIECE = 10
UNKNOWN = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = [np.uint64(pow(int(_BASE), k, 2**64)) for k in range(LONGEST_PIECE + 1)]
_UNSEEN_CHARACTER = 1e-7


def vocabulary(path: str) -> np.ndarray:
    """Hashes, sorted, of a sentencepiece model's pieces without digits, signs or more than ten characters."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(k) for k in range(model.get_piece_size()))
    kept = [p for p in pieces if 0 < len(p) <= LONGEST_PIECE and (p.replace("▁", "").isalpha() or p == "▁")]
    return np.unique(np.concatenate([_running(codes)[:, -1] for codes, _ in _by_length(kept)]))


def _running(codes: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of each row, the empty one first."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for k in range(codes.shape[1]):
        out[:, k + 1] = out[:, k] * _BASE + codes[:, k] + np.uint64(1)
    return out


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points and places of words of equal length, at most ``MOST_TOGETHER`` at once."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    array = np.array(words, dtype=object)
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for at in (same[k:k + MOST_TOGETHER] for k in range(0, len(same), MOST_TOGETHER)):
            yield array[at].astype(f"U{length}").view(np.uint32).reshape(len(at), length).astype(np.uint64), at


@dataclass
class Model:
    """Languages, the vocabulary's hashes, and a row of probabilities for each piece (last: an unseen character)."""

    languages: list[str]
    pieces: np.ndarray
    chances: np.ndarray

    def _lattice(self, codes: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """For each start and end: the rows where a piece lies there, and the pieces."""
        running, found = _running(codes), {}
        for end in range(1, codes.shape[1] + 1):
            for start in range(end - 1, max(-1, end - LONGEST_PIECE - 1), -1):
                h = running[:, end] - running[:, start] * _POWERS[end - start]
                piece = np.minimum(np.searchsorted(self.pieces, h), len(self.pieces) - 1)
                there = self.pieces[piece] == h
                if start == end - 1:
                    piece = np.where(there, piece, len(self.pieces))
                    there[:] = True
                rows = np.flatnonzero(there)
                if len(rows):
                    found[start, end] = rows, piece[rows]
        return found

    def _forward(self, lattice: dict, n: int, length: int) -> np.ndarray:
        alpha = np.zeros((length + 1, n, len(self.languages)))
        alpha[0] = 1
        for (start, end), (rows, piece) in lattice.items():
            alpha[end, rows] += alpha[start, rows] * self.chances[piece]
        return alpha

    def log_likelihoods(self, words: list[str]) -> np.ndarray:
        """A row for each word, a column for each language."""
        out = np.zeros((len(words), len(self.languages)))
        for codes, at in _by_length(words):
            out[at] = np.log(self._forward(self._lattice(codes), *codes.shape)[-1])
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used over all segmentations of the words, which occur ``counts`` times in each language."""
        used = np.zeros_like(self.chances)
        for codes, at in _by_length(words):
            lattice, (n, length) = self._lattice(codes), codes.shape
            alpha = self._forward(lattice, n, length)
            beta = np.zeros_like(alpha)
            beta[length] = counts[at] / alpha[length]
            for (start, end), (rows, piece) in sorted(lattice.items(), key=lambda x: -x[0][1]):
                beta[start, rows] += beta[end, rows] * self.chances[piece]
            for (start, end), (rows, piece) in lattice.items():
                share = alpha[start, rows] * self.chances[piece] * beta[end, rows]
                for language in range(len(self.languages)):
                    used[:, language] += np.bincount(piece, share[:, language], len(used))
        return used


def fit(words: list[str], counts: np.ndarray, languages: list[str], pieces: np.ndarray, rounds: int = 4) -> Model:
    """Learn piece probabilities from words and how often each occurs in each language."""
    model = Model(languages, pieces, np.full((len(pieces) + 1, len(languages)), 1 / len(pieces)))
    for _ in range(rounds):
        used = model.expected_counts(words, counts) + 0.01
        model.chances = used / used.sum(0)
        model.chances[-1] = _UNSEEN_CHARACTER
    return model


def _parts(column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words with a word start, cut to bounded length; and for each cut word in the texts its text and place."""
    raw, offsets = text_bytes(column)
    starts, ends = word_spans(raw, offsets, NO_LETTERS)
    _, first, place = np.unique(span_hashes(raw, starts, ends, fold_case=False), return_index=True, return_inverse=True)
    data = raw.tobytes()
    words = ["▁" + data[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    return words, np.searchsorted(offsets, starts, "right") - 1, place


def _cut(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words in parts of bounded length, and the word of each part."""
    if all(len(w) <= LONGEST_PART for w in words):
        return words, np.arange(len(words))
    parts = [(w[k:k + LONGEST_PART], i) for i, w in enumerate(words) for k in range(0, len(w), LONGEST_PART)]
    return [p for p, _ in parts], np.array([i for _, i in parts])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_encoders()
    for batch in slices(batches):
        words, text, place = _parts(batch.column("text"))
        parts, word = _cut(words)
        lang = batch.column("lang").dictionary_encode()
        code, n_langs = lang.indices.to_numpy()[text], max(1, len(lang.dictionary))
        pairs, n = np.unique(place * n_langs + code, return_counts=True)
        first = np.searchsorted(word, np.arange(len(words) + 1))
        size = np.diff(first)[pairs // n_langs]
        pair = np.repeat(np.arange(len(pairs)), size)
        part = np.arange(len(pair)) + (first[pairs // n_langs] - np.cumsum(size) + size)[pair]
        named = lang.dictionary.take(pa.array(pairs[pair] % n_langs))
        yield pa.RecordBatch.from_pydict({"lang": named, "word": pa.array([parts[k] for k in part], pa.string()), "n": n[pair]})


def _chance(*columns: str) -> Column:
    """A number from 0 to 1 for each row, the same one each time."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def _commonest(counted: DataFrame, most: int) -> DataFrame:
    """About ``most`` words of each language of ``counted(lang, word, n)``: the commonest, and of equally common ones an even share."""
    levels = counted.groupBy("lang", "n").agg(F.count("*").alias("words")).toPandas().sort_values(["lang", "n"], ascending=[True, False])
    before = levels.groupby("lang")["words"].cumsum() - levels["words"]
    shares = zip(levels["lang"].tolist(), levels["n"].tolist(), ((most - before) / levels["words"]).tolist(), strict=True)
    table = counted.sparkSession.createDataFrame(list(shares), "lang string, n long, share double")
    return counted.join(F.broadcast(table), ["lang", "n"]).where(_chance("word") < F.col("share")).select("lang", "word", "n")


def train(docs: DataFrame, tokenizer: str, most_documents: int = MOST_DOCUMENTS, most_words: int = MOST_WORDS) -> Model:
    """Learn each language from about ``most_documents`` of its documents that aren't held out, and their ``most_words`` commonest words."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("doc_id", "lang", "text")
    shares = known.groupBy("lang").agg((most_documents / F.count("*")).alias("share"))
    texts = known.join(F.broadcast(shares), "lang").where(_chance("doc_id", "text") < F.col("share"))
    counted = texts.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
    rows = _commonest(counted, most_words).toArrow().sort_by([("lang", "ascending"), ("word", "ascending")])
    counted.unpersist()
    if not rows.num_rows:
        return Model([], np.zeros(0, np.uint64), np.zeros((1, 0)))
    pieces = vocabulary(tokenizer)
    models = []
    for lang in rows.column("lang").unique().to_pylist():
        own = rows.filter(pc.equal(rows.column("lang"), lang))
        models.append(fit(own.column("word").to_pylist(), own.column("n").to_numpy().astype(float)[:, None], [lang], pieces))
    return Model([m.languages[0] for m in models], pieces, np.column_stack([m.chances for m in models]))


def _predicted(batch: pa.RecordBatch, model: Model) -> tuple[pa.Array, np.ndarray]:
    """Language and score for each text; ``__lettered`` tells which texts have a letter."""
    words, text, place = _parts(batch.column("text"))
    parts, word = _cut(words)
    n, names = batch.num_rows, np.array([*model.languages, UNKNOWN], object)
    if not model.languages:
        return pa.array([UNKNOWN] * n), np.zeros(n)
    logs = model.log_likelihoods(parts)
    total = np.column_stack([np.bincount(text, np.bincount(word, column, len(words))[place], n) for column in logs.T])
    lettered = batch.column("__lettered").to_numpy(zero_copy_only=False)
    chances = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
    return pa.array(names[np.where(lettered, total.argmax(1), -1)], pa.string()), np.where(lettered, chances, 0.0)


def _lettered() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every text of ``docs(doc_id, text)``; the score is the language's posterior probability."""

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in slices(batches):
            lang, score = _predicted(batch, model)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": lang, "score": score})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _lettered().alias("__lettered"))
    return rows.mapInArrow(identified, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, with null in ``lang`` replaced by the prediction.

    Null stays if the model knows no language.
    """

    columns = docs.columns

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in slices(batches):
            lang, _ = _predicted(batch, model)
            lang = pc.if_else(pc.equal(lang, UNKNOWN), pa.scalar(None, pa.string()), lang)
            at = batch.schema.get_field_index("lang")
            filled = batch.set_column(at, batch.schema.field("lang"), pc.coalesce(batch.column("lang"), lang.cast(batch.schema.field("lang").type)))
            yield filled.filter(batch.column("__lettered")).select(columns)

    return docs.withColumn("__lettered", _lettered()).mapInArrow(known, docs.schema)
