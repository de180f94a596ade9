"""Exact and near duplicates against brute force, and the exchange code they share."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratafactor.llm import near_dedup
from stratafactor.llm.components import connected_components
from stratafactor.llm.exact_dedup import exact_duplicates
from stratafactor.llm.exchange import pack_for_owners, pack_sorted, unpack_sorted
from stratafactor.llm.near_dedup import near_duplicates


@pytest.mark.parametrize("keys", [[], [0], [5, 5, 6], [0, 1, 2**63, 2**64 - 1], list(range(0, 9000, 3))])
def test_sorted_keys_survive_packing(keys):
    assert unpack_sorted(pack_sorted(np.array(keys, np.uint64))).tolist() == keys


def test_every_key_goes_to_one_owner():
    keys = np.random.default_rng(1).integers(0, 1 << 44, 5000, dtype=np.uint64)
    order, parts = pack_for_owners(keys, 7, 44)
    assert [p[1] for p in parts] == [0, *(p[2] for p in parts[:-1])] and parts[-1][2] == 5000
    for owner, start, end, code in parts:
        assert (unpack_sorted(code) + np.uint64((owner << 44) // 7)).tolist() == keys[order[start:end]].tolist()


def test_exact_duplicates_keep_the_largest_id(odd_documents):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(odd_documents).collect()}
    assert found == {
        (1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True),
        (6, 6, 1, True), (7, 7, 1, True), (8, 8, 1, True), (9, 9, 1, True), (10, 10, 2, True),
    }


def test_exact_duplicates_equal_groups_by_bytes(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices("aAéÉ \n", k=draw.randrange(5))) for _ in range(800)]
    normal = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in texts]
    groups = defaultdict(list)
    for k, text in enumerate(normal):
        groups[text].append(k)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    for r in exact_duplicates(docs, owners=5).collect():
        group = groups[normal[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (group[-1], len(group), r.doc_id == group[-1])
        assert r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest()


def test_near_duplicates_of_odd_rows(odd_documents):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(odd_documents).collect()}
    assert found[1] == (36, 1, True) and found[2] == (36, 1, False) and found[3] == (37, 1, False)
    assert found[4] == found[4][:1] + (4, True) and found[4][0] == found[5][0] == found[6][0] == 0
    assert found[7] == (1, 7, True) and found[8] == (1, 7, False) and found[10] == (3, 10, True)
    assert found[None] == (36, None, True)


def test_empty_tables_have_no_duplicates(no_documents):
    assert exact_duplicates(no_documents).count() == 0 and near_duplicates(no_documents).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    draw, texts = random.Random(5), []
    for _ in range(12):
        base = [str(draw.randrange(10**6)) for _ in range(draw.randrange(30, 120))]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = str(draw.randrange(10**6))
            texts.append(copy)
    draw.shuffle(texts)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 85).collect()} == dict(enumerate(root))


def test_texts_sent_grow_with_the_group_and_not_its_square(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL_ROWS", 16)
    base, sent = [str(k) for k in range(300)], []
    count_rows = near_dedup._cell_rows

    def counted(candidates):
        sent[-1] += candidates.selectExpr("sum(size(cells))").first()[0] or 0
        return count_rows(candidates)

    monkeypatch.setattr(near_dedup, "_cell_rows", counted)
    for size in (100, 200, 400):
        sent.append(0)
        texts = [(k, " ".join([*base[: k % 300], f"x{k}", *base[k % 300 + 1 :]])) for k in range(size)]
        found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        assert {r.component_id for r in found} == {0} and len(found) == size
    assert sent[2] < 2.6 * sent[1] < 2.6 * 2.6 * sent[0] and sent[2] < 4 * 400


@pytest.mark.parametrize("cell_rows", [4, 256])
def test_unlike_texts_of_one_group_are_all_compared(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_dedup, "CELL_ROWS", cell_rows)
    # every text shares most words with its neighbours in the row and few with those farther away
    texts = [[str(w) for w in range(6 * k, 6 * k + 120)] for k in range(40)] + [["z", *map(str, range(118))]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}


def test_bands_find_links_at_the_lowest_similarity():
    equal = np.random.default_rng(3).random((50_000, near_dedup.MINIMA)) < 0.8
    found = np.zeros(len(equal), bool)
    for members in near_dedup._BAND_MEMBERS:
        found |= equal[:, members].all(axis=1)
    assert (~found).mean() < 0.0005


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(60)] + [(101, 100)], "high long, low long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("groups", [1, 1 << 22])
def test_texts_without_candidates_are_dropped_before_the_join(spark, monkeypatch, groups):
    monkeypatch.setattr(near_dedup, "TEXT_GROUPS", groups)
    texts = spark.range(50).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    cells = spark.createDataFrame([(3, [7]), (40, [7, 8])], "doc_id long, cells array<long>")
    found = near_dedup._with_texts(cells, texts)
    assert sorted((r.doc_id, r.text, r.cells) for r in found.collect()) == [(3, "3", [7]), (40, "40", [7, 8])]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
