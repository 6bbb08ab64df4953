"""Token files, cached counts and packing against the tokenizer libraries themselves."""

import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citystar.llm import language, packing, rans
from citystar.llm.digest_cache import count_tokens
from citystar.llm.token_files import read_token_files, write_token_files
from citystar.llm.tokens import text_encoder, tokenizer_file
from tests.llm.rows import ODD, documents


def plain_ids(name, text):
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=300))
def test_coded_ids_come_back(ids):
    ids = np.array(ids, "<u4")
    assert (rans.decode(rans.encode(ids)) == ids).all()


def test_blocks_decode_alone_and_damage_is_noticed():
    ids = (np.random.default_rng(0).zipf(1.3, 200_000) % 50_000).astype("<u4")
    coded = rans.encode(ids)
    size = len(rans.decode(coded, 1, 2))
    assert len(coded.block_words) == 4 and (rans.decode(coded, 1, 2) == ids[size:2 * size]).all()
    coded.stream = coded.stream[:-400] + bytes(400)
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(coded)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_same_ids(name):
    texts = [*ODD, "a   b", " \n c", "don't  'll ", "　a　 b", "ä ̈b İ ΑΣ ς"]
    got = text_encoder(tokenizer_file(name)).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain_ids(name, t) for t in texts]


def test_language_tasks_free_the_words_that_encoders_remember():
    text_encoder(tokenizer_file("word_bpe_49k.json")).encode(["a word"])
    list(language._word_counts(iter([])))
    assert text_encoder.cache_info().currsize == 0


def test_token_files_round_trip(spark, scratch):
    write_token_files(documents(spark, ODD), f"{scratch}/t", tokenizer_file("byte_bpe_50k.json"), end_id=2)
    rows = read_token_files(spark, f"{scratch}/t").orderBy("doc_id").collect()
    want = [[*plain_ids("byte_bpe_50k.json", t), 2] for t in ODD]
    assert [r.token_ids for r in rows] == want
    assert [r.start for r in rows] == [0, *np.cumsum([len(w) for w in want])[:-1]]
    digests = read_token_files(spark, f"{scratch}/t", as_digest=True).orderBy("doc_id").collect()
    assert [d.ids_crc32 for d in digests] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in want]
    write_token_files(documents(spark, ODD).limit(0), f"{scratch}/none", tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert read_token_files(spark, f"{scratch}/none").isEmpty()


def test_counts_are_cached_by_content(spark, scratch):
    path = tokenizer_file("piece_bpe_32k.model")
    model, docs = sentencepiece.SentencePieceProcessor(model_file=path), documents(spark, ODD)
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, f"{scratch}/c", path).collect()}
        assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(ODD)}
    assert spark.read.parquet(f"{scratch}/c").count() == len({t or "" for t in ODD})
    assert count_tokens(docs.limit(0), f"{scratch}/c", path).isEmpty()


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 5), min_size=1), st.integers(0, 20))
def test_the_fullest_combination_is_found(lengths, room):
    counts = np.zeros(21, int)
    reachable = {0}
    for length, n in lengths.items():
        counts[length] = n
        reachable = {r + k * length for r in reachable for k in range(n + 1)}
    chosen = packing.fullest(counts, room)
    assert all(k <= counts[length] for length, k in chosen.items())
    assert sum(length * k for length, k in chosen.items()) == max(r for r in reachable if r <= room)


def test_packed_documents_fill_sequences_without_gaps(spark, scratch):
    docs = documents(spark, ODD * 3)
    rows = packing.pack_documents(docs, f"{scratch}/p", tokenizer_file("word_bpe_49k.json"), 0, capacity=512).toPandas()
    for i, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = [*plain_ids("word_bpe_49k.json", (ODD * 3)[i]), 0]
        assert pieces["length"].tolist() == [len(ids[k:k + 512]) for k in range(0, len(ids), 512)]
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(np.array(ids[k:k + 512], "<u4").tobytes()) for k in range(0, len(ids), 512)]
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 512 and rows["doc_id"].nunique() == len(ODD) * 3
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // 512)
    assert packing.pack_documents(docs.limit(0), f"{scratch}/e", tokenizer_file("word_bpe_49k.json"), 0).isEmpty()
