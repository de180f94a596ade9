"""Decontamination and its index against plain searches."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratafactor.llm.decontamination import contaminated_spans, without_spans
from stratafactor.llm.full_text import FullTextIndex

ITEMS = "item_id long, text string, doc_id string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize(("size", "words"), [(1, 1), (40, 2), (3000, 4), (5000, 60)])
def test_index_finds_every_phrase_everywhere(size, words):
    draw = np.random.default_rng(size)
    text = draw.integers(0, words + 1, size)
    text[-1] = 0
    phrases, lengths = draw.integers(1, words + 1, (60, 4)), draw.integers(1, 5, 60)
    found = zip(*(x.tolist() for x in FullTextIndex(text, words).find(phrases, lengths)), strict=True)
    want = [
        (p, at) for p in range(60) for at in range(size - lengths[p] + 1)
        if (text[at : at + lengths[p]] == phrases[p, : lengths[p]]).all()
    ]
    assert sorted(found) == want


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def plain_search(texts, items, window):
    """Hit words and items of each text, by comparing every window at every place."""
    found = []
    for text in texts:
        words, hit, owners = words_of(text), set(), set()
        for item, passage in items:
            phrase = words_of(passage)
            size = min(window, len(phrase))
            for a in range(len(phrase) - size + 1 if phrase else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == phrase[a : a + size]:
                        hit.update(range(b, b + size))
                        owners.add("" if item is None else str(item))
        found.append((len(words), hit, sorted(owners)))
    return found


@pytest.mark.parametrize("limits", [{}, {"shard_words": 30}, {"pass_bytes": 200, "shard_words": 100}])
def test_spans_match_a_plain_search(spark, limits):
    draw = random.Random(7)
    some = lambda n: " ".join(draw.choice(["Ab", "ab", "É", "é", "日本", "x1", "so-so", "it's"]) for _ in range(n))
    items = [(k, some(draw.randrange(3, 12))) for k in range(12)] + [(3, "only here"), (None, "Z"), (20, None), (21, "  ?"), (22, "z")]
    texts = [some(draw.randrange(60)) for _ in range(60)] + [None, "", "...", "Z\u0000z!", "only HERE, only\there", "only"] * 2
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, item_id string")
    table = spark.createDataFrame([(*i, None) for i in items], ITEMS)
    found = contaminated_spans(docs, table, window=5, **limits).orderBy("doc_id").collect()
    for row, text, (n, hit, owners) in zip(found, texts, plain_search(texts, items, 5), strict=True):
        assert (row.n_words, row["items"]) == (n, owners), text
        assert {w for s in row.spans for w in range(s.word, s.word + s.words)} == hit
        assert [words_of(text[s.start : s.start + s.length]) for s in row.spans] == [
            words_of(text)[s.word : s.word + s.words] for s in row.spans
        ]


def test_text_without_its_spans(spark):
    docs = spark.createDataFrame([(1, "Öl: a b c! Then a b c."), (2, "clean"), (3, None)], "doc_id long, text string")
    table = spark.createDataFrame([(1, "A b c", None)], ITEMS)
    found = docs.join(contaminated_spans(docs, table), "doc_id").select("doc_id", without_spans("text").alias("rest"))
    assert {r.doc_id: r.rest or "" for r in found.collect()} == {1: "Öl: ! Then .", 2: "clean", 3: ""}


def test_empty_tables_and_odd_documents(spark, odd_documents, no_documents):
    empty, one = spark.createDataFrame([], ITEMS), spark.createDataFrame([(1, "long text with many", None)], ITEMS)
    assert contaminated_spans(no_documents, one).count() == 0
    assert contaminated_spans(odd_documents, empty).where(F.size("spans") > 0).count() == 0
    found = contaminated_spans(odd_documents, one).where(F.size("spans") > 0).collect()
    assert [(r.doc_id, len(r.spans), r.n_words) for r in found] == [(9, 4000, 20001)]
