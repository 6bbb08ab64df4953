"""Similarity groups, vector search, quality counts, personal data, mixing, and the two text models."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from citystar.llm import language, mixing, personal_data, quality, stages, toxicity
from citystar.llm.folds import held_out
from citystar.llm.shingle_join import similar_documents
from citystar.llm.tokens import tokenizer_file
from citystar.llm.vector_search import top_inner_products
from tests.llm.rows import ODD, documents, prose

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_groups_equal_those_of_all_pairs(spark, scratch):
    rng, texts = random.Random(3), [*ODD, "one TWO three", "One two three"]
    vocabulary = [f"w{k}" for k in range(400)]
    for seed in range(12):
        base = prose(60 if seed == 0 else rng.randint(5, 60), seed, vocabulary).split()
        for _ in range(6 if seed else 60):  # copies with a few words changed, on both sides of the limit
            copy = [rng.choice(vocabulary) if rng.random() < 0.03 else w for w in base]
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 4 * len(a & sets[j]) >= 3 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, texts), f"{scratch}/s").collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similar_documents(documents(spark, ["a"]).limit(0), f"{scratch}/e").isEmpty()


def test_vector_search_equals_brute_force(spark, scratch):
    rng = np.random.default_rng(1)
    vectors = [(int(i), [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(400, 6)).round(1).astype("f4"))]
    odd = [(400, None), (401, [1.0] * 5 + [None]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, [1.0]), (None, [1.0] * 6), (410, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "vec_id long, embedding array<float>, score int")
    got = [tuple(r) for r in top_inner_products(table, f"{scratch}/v", every=10).orderBy("query_id", "rank").collect()]
    ids, whole = np.arange(400), np.floor(1024 * np.array([v for _, v in vectors])).astype(int)
    want = []
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert got == want


def test_quality_counts_equal_plain_ones(spark, scratch):
    texts = [*ODD, "same line\nsame line\n \n \nother", prose(12, 5) + " " + prose(12, 5), "a " * 50, "odd # * $ % & | < > !"]
    got = {r.doc_id: tuple(r[1:7]) for r in quality.judge(documents(spark, texts), f"{scratch}/q").collect()}
    for i, text in enumerate(t or "" for t in texts):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert got[i] == (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated),
                          len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_thresholds_follow_each_source(spark, scratch):
    """Pipes are usual in one source and drop a text in the other."""
    words = [f"word{k}" for k in range(300)]
    piped = [prose(40, k, words).replace(" ", " | ") for k in range(41)]
    docs = documents(spark, piped + [prose(40, k, words) for k in range(100, 140)], sources={i: "tables" for i in range(40)})
    kept = {r.doc_id for r in quality.judge(docs, f"{scratch}/q").where("kept").collect()}
    assert kept == set(range(81)) - {40}


def test_personal_data_patterns_and_added_spans(spark):
    """Addresses and numbers are made up."""
    found = ["write to jo.doe@mail.example.com now", "host 10.0.0.7 and 999.1.1.1", "card 4111 1111 1111 1111 ok", "call +1 (017) 555-7713.", "version 2.0 of 2016"]
    docs = documents(spark, [*found * 8, *ODD, "the number 4111111111111112 has an error"])
    chain = personal_data.train(personal_data.labelled_words(docs))
    rows = {r.doc_id: r for r in personal_data.find(docs, chain).collect()}
    base = ["email:9:32", "ip:5:13", "card:5:24", "phone:5:22", ""]
    for i, spans in enumerate(base):
        assert rows[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest() and rows[i].spans.startswith(spans)
    assert rows[4].spans == "" and rows[len(rows) - 1].spans == "card:11:27"
    masked = personal_data.find(docs, chain, replace=True)
    assert masked.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}
    assert texts[0] == ("write to <email> now", 20) and texts[len(found) * 8] == (None, None)
    assert personal_data.find(docs.limit(0), chain).isEmpty()


def test_repeated_words_leave_room_for_rare_ones(spark):
    """Addresses and numbers are made up."""
    labelled = personal_data.labelled_words(documents(spark, ["to jo.doe@mail.example.com", "host 10.0.0.7 up", "card 4111111111111111", "in 2016", "call +1 (017) 555-7713 now"]))
    repeated = labelled.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(40)))).drop("k")
    once, often = (personal_data.train(rows, most=labelled.count()) for rows in (labelled, repeated))
    assert np.allclose(once.emissions, often.emissions, atol=0.01) and np.allclose(once.steps, often.steps, atol=0.01)


def test_overlapping_personal_data_is_masked_whole(spark):
    """Addresses and numbers are made up."""
    texts = ["to a.4111111111111111.doe@x.example now", "a.10.0.0.7.b@x.example", "call +4111 1111 1111 111 ok", "10.0.0.7 b@x.example"]
    nothing_added = personal_data.fit(np.zeros((0, 1), int), np.zeros((0, 1), int), np.zeros(0))
    masked = personal_data.find(documents(spark, texts), nothing_added, replace=True)
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["to <email> now", "<email>", "call <phone> ok", "<ip> <email>"]


def test_viterbi_equals_trying_all_labels():
    rng = np.random.default_rng(2)
    chain = personal_data.Chain(rng.normal(0, 3, (personal_data._SHAPES, 5)), rng.uniform(-1, 1, (5, 5)))
    shapes = rng.integers(0, personal_data._SHAPES, 6)
    ways = np.stack(np.meshgrid(*[range(5)] * 6, indexing="ij"), -1).reshape(-1, 6)
    closed = np.pad(ways, ((0, 0), (1, 1)))
    scores = chain.emissions[shapes, ways].sum(1) + chain.steps[closed[:, :-1], closed[:, 1:]].sum(1)
    assert chain.decode(shapes, np.zeros(6, int)).tolist() == ways[scores.argmax()].tolist()


def test_mixture_meets_its_targets(spark, scratch):
    rng = random.Random(4)
    texts = [None, "", *[prose(rng.randint(1, 80), k) for k in range(900)], prose(2000, 1)]
    docs = documents(spark, texts, sources={i: [None, "a", "b", "c"][i % 4] for i in range(len(texts))})
    sizes = mixing.write_sizes(docs, f"{scratch}/sizes")
    first, again = (sorted(map(tuple, mixing.mix(sizes, f"{scratch}/{k}").collect()), key=str) for k in "xy")
    assert first == again and len(first) == len(texts)
    assert sum({r[1]: r[4] for r in first}.values()) == pytest.approx(1.5 * sum(r[2] for r in first))
    for source in (None, "a", "b", "c"):
        rows = [r for r in first if r[1] == source]
        assert abs(sum(r[2] * r[5] for r in rows) - rows[0][4]) < 60 and all(0 <= r[5] <= 2 for r in rows)
    assert mixing.mixture(docs, f"{scratch}/m").columns == docs.columns
    assert mixing.mixture(docs.limit(0), f"{scratch}/e").isEmpty()


def test_language_is_told_on_held_out_texts(spark):
    words = {"en": "the of and with this that light water house".split(), "de": "der und nicht mit über straße haus wasser".split()}
    texts, langs = [*ODD], {}
    for k in range(200):
        lang = ("en", "de")[k % 2]
        langs[len(texts)] = lang
        texts.append(prose(8, k, words[lang]))
    docs = documents(spark, texts, langs)
    model = language.train(docs, tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    tested = [r.doc_id for r in docs.where(held_out()).collect() if r.doc_id in langs]
    assert len(tested) > 20 and np.mean([got[i] == langs[i] for i in tested]) > 0.95
    assert [got[i] for i in (0, 1, 2, 3)] == ["und"] * 4
    assert language.identify(docs.limit(0), model).isEmpty()
    nothing = language.train(docs.limit(0), tokenizer_file("piece_bpe_32k.model"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_scripts_without_spaces_are_learnt_whole(spark):
    """Runs start alike in two languages and go on differently; a third has more words than are learnt. All text is made up."""
    rng, texts, langs = random.Random(5), [], {}
    endings = {"ja": "のにはをたがでてとしれさ", "zh": "的是不了我这们来说为你个"}
    for k in range(240):
        lang = langs[k] = ("en", "ja", "zh")[k % 3]
        latin = " ".join("".join(rng.choices("etaoinshr", k=6)) for _ in range(30))
        texts.append(latin if lang == "en" else "".join(rng.choices("山川水火木金土日月人", k=24)) + "".join(rng.choices(endings[lang], k=40)))
    docs = documents(spark, texts, langs)
    model = language.train(docs, tokenizer_file("piece_bpe_32k.model"), most_words=100)
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()} == langs


def test_toxic_texts_score_higher(spark):
    texts = [*ODD, *[prose(30, k) + (" you awful fool" if k % 4 == 0 else "") for k in range(400)]]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int("fool" in (t or ""))) for i, t in enumerate(texts) if i % 9], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, toxicity.train(docs, labels)).collect()}
    assert len(scores) == len(texts) and all((scores[i] > 0.3) == ("fool" in (t or "")) for i, t in enumerate(texts))
    assert {r.score for r in toxicity.score_texts(docs, toxicity.train(docs, labels.limit(0))).collect()} == {0.5}


def test_words_that_are_toxic_only_together(spark):
    """Either word alone is as often in toxic texts as any other. Texts and labels are made up."""
    added = [" go home", *[" go"] * 7, *[" home"] * 7, " you awful fool", *[""] * 4]
    texts = [prose(30, k) + added[k % len(added)] for k in range(840)]
    docs = documents(spark, texts)
    toxic = {i: int("go home" in t or "fool" in t) for i, t in enumerate(texts)}
    machine = toxicity.train(docs, spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int"))
    assert {r.doc_id: int(r.score > 0.3) for r in toxicity.score_texts(docs, machine).collect()} == toxic


def test_stages_keep_columns_and_clean_documents(spark):
    texts = [*ODD, *[prose(50, k, [f"word{j}" for j in range(300)]) for k in range(30)]]
    docs = documents(spark, texts, {i: "en" for i in range(9, len(texts))})
    known = stages.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns and {r.doc_id for r in known.collect()} == set(range(len(texts))) - {0, 1, 2, 3}
    unlabelled = stages.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()
    assert {(r.doc_id, r.lang) for r in unlabelled} == {(i, None) for i in range(4, len(texts))}
    single = stages.keep_one_of_each_group(spark, docs, "")
    assert single.columns == docs.columns and {r.doc_id for r in single.collect()} == set(range(len(texts))) - {10}
