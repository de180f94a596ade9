"""Learned operators: held-out accuracy, exact statistics and odd rows."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stratafactor.llm import language_id, nearest, ngram_scores, toxicity

ENGLISH = "the house stands near the river and the children walk to school with their mother every morning".split()
GERMAN = "das haus steht nahe dem fluss und die kinder gehen jeden morgen mit ihrer mutter zur schule".split()


def _texts(words, count, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=30)) for _ in range(count)]


def test_languages_of_unseen_texts(spark, odd_documents, no_documents):
    rows = [(t, lang) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for t in _texts(words, 20, 1)]
    names, profiles = language_id.language_profiles(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    assert names == ["de", "en"] and np.allclose(np.linalg.norm(profiles, axis=1), 1)
    asked = [(k, t) for k, t in enumerate(_texts(ENGLISH, 10, 2) + _texts(GERMAN, 10, 3))]
    found = language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), names, profiles)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {k: "en" if k < 10 else "de" for k in range(20)}
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(odd_documents, names, profiles).collect()}
    assert odd[4] == odd[5] == odd[6] == odd[10] == ("und", 0.0) and odd[7][0] == "de"
    names, profiles = language_id.language_profiles(no_documents)
    assert names == [] and language_id.identify_languages(odd_documents, names, profiles).where("lang_pred != 'und'").count() == 0


def test_short_texts_in_a_large_alphabet_take_little_memory():
    draw = np.random.default_rng(1)
    letters = [np.r_[32, draw.integers(0x4E00, 0x9FA0, 50), 32] for _ in range(6000)]
    tracemalloc.start()
    vectors = language_id.bundle(letters, np.arange(6000), 6000)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 600e6
    few = language_id.bundle(letters[70:80], np.arange(10), 10)
    assert np.array_equal(vectors[70:80], few)


def test_toxic_words_and_stems_are_learned(spark, odd_documents, no_documents):
    # made-up insults: one plain word, and a stem that never ends the same way twice
    texts = _texts(ENGLISH, 300, 4)
    rows = [(k, f"{t} blockhead" if k % 10 == 0 else f"{t} zonkle{chr(97 + k % 26)}{k}x" if k % 10 == 1 else t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 10 < 2).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[k] >= 0.5) == (k % 10 < 2) for k in range(200, 300))
    assert toxicity.score_toxicity(odd_documents, model).where("score between 0 and 0.5").count() == 12
    unlabelled = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, unlabelled).where("score >= 0.5").count() == 0
    assert toxicity.score_toxicity(no_documents, model).count() == 0


def test_scores_count_every_training_token(spark, odd_documents, no_documents):
    texts = [" ".join(t.split()[: k % 30]) for k, t in enumerate(_texts(ENGLISH, 400, 5) + _texts(GERMAN, 100, 6))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = Counter(w for k, t in enumerate(texts) if k % 4 for w in [*t.split(), None])
    total, types = sum(counts.values()), len(counts)
    better = 0
    for r in ngram_scores.score_texts(docs, F.col("doc_id") % 4 != 0, owners=3).collect():
        words = [*texts[r.doc_id].split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(r.base_score - base) < 1e-9 * max(1, -base) and math.isfinite(r.score) and r.score <= 0
        better += (r.score > r.base_score) - (r.score < r.base_score)
    assert better > 0
    odd = ngram_scores.score_texts(odd_documents, F.lit(False))
    assert odd.count() == 12 and odd.where("n_known > 0 or score is null or score > 0").count() == 0
    assert ngram_scores.score_texts(no_documents, F.lit(True)).count() == 0


def test_scores_equal_those_of_a_plain_count(spark, monkeypatch):
    weights = np.array([[0.25, 0.75, 0.0], *([0.1, 0.3 + b / 100, 0.6 - b / 100] for b in range(1, ngram_scores.BUCKETS))])
    monkeypatch.setattr(ngram_scores, "learn_weights", lambda histogram: weights)
    texts = [t.split()[: k % 30] for k, t in enumerate(_texts(ENGLISH, 90, 8) + _texts(GERMAN, 30, 9))]
    words, pairs = Counter(), Counter()
    for text in (t for k, t in enumerate(texts) if k % 4 and k < 110):
        words.update([*text, None])
        pairs.update(zip([None, *text], [*text, None], strict=True))
    total = sum(words.values())

    def probability(before, word):
        bucket = words[before].bit_length()
        shares = 1 / (len(words) + 1), words[word] / total, pairs[before, word] / max(words[before], 1)
        return float(weights[bucket] @ shares)

    for before in (None, "the", "never seen"):
        assert math.isclose(sum(probability(before, w) for w in [*words, "new"]), 1)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    for r in ngram_scores.score_texts(docs, F.expr("doc_id % 4 != 0 and doc_id < 110"), owners=3).collect():
        text = texts[r.doc_id]
        want = sum(math.log10(probability(a, b)) for a, b in zip([None, *text], [*text, None], strict=True))
        assert math.isclose(r.score, want, rel_tol=1e-9)


def test_keys_of_word_pairs_grow_with_the_corpus():
    assert [ngram_scores.pair_key_bits(size) for size in (0, 10**9, 10**14, 10**18)] == [44, 44, 60, 64]


def test_mixture_weights_follow_the_held_back_text():
    import pandas as pd

    rows = pd.DataFrame({"bucket": [1, 1, 2], "s0": 0.01, "s1": [0.1, 0.1, 0.1], "s2": [0.9, 0.9, 0.0], "tokens": [500, 500, 1000]})
    weights = ngram_scores.learn_weights(rows)
    assert np.allclose(weights.sum(axis=1), 1) and weights[1, 2] > 0.9 and weights[2, 1] > 0.9
    assert weights[0, 2] == 0


def test_neighbours_reach_the_recall_of_brute_force(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(3000, 32)) + 2 * draw.normal(size=(12, 32))[draw.integers(0, 12, 3000)]
    vectors[100:140] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5150, [1.0]), (5200, [None] * 32), (None, [1.0] * 32)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for k in range(0, 3000, 50):
        near = np.round(unit @ unit[k], 12)
        near[k] = -2
        own = found[found.query_id == k].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(np.lexsort((np.arange(3000), -near))[:5]) & set(own.vec_id))
    assert found.query_id.max() < 3000 and hits >= 0.9 * 300
    assert found[found.query_id == 100].sort_values("rank").vec_id.tolist() == [101, 102, 103, 104, 105]


def test_repeated_rows_hide_no_neighbour_and_few_ranges_are_exact(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 16))
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "y")] * 20
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 7 == 0, k=8, ranges=1).toPandas()
    for k in range(0, 400, 7):
        order = np.argsort(-np.where(np.arange(400) == k, -2, unit @ unit[k]))[:8]
        assert found[found.query_id == k].sort_values("rank").vec_id.tolist() == order.tolist()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [2, 1]
    assert nearest.nearest_neighbours(table.where("vec_id > 9"), F.lit(True)).count() == 0
