"""Mixing, sharding, packing and token counts: their laws on small and odd tables."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratafactor.llm import mixing, packing, sharding, token_counts


def test_expected_shares_meet_the_targets(spark):
    # made-up documents: two sources with unlike language shares
    rows = [(k, "a b c d " * (k % 5 + 1), ("en", "de", "fr")[k % 3 if k % 2 else 0], f"s{k % 4}") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    languages = {"en": 0.7, "de": 0.2, "other": 0.1}
    mixed = mixing.mix_to_targets(docs, languages, {"prose": 1.0}, source_power=1.0).toPandas()
    weight = mixed.tokens * mixed.probability
    shares = (weight.groupby(mixed.language).sum() / weight.sum()).to_dict()
    assert shares == pytest.approx(languages, abs=1e-4)
    natural = mixed.tokens.groupby(mixed.source).sum() / mixed.tokens.sum()
    assert (weight.groupby(mixed.source).sum() / weight.sum()).to_dict() == pytest.approx(natural.to_dict(), abs=1e-4)
    assert mixed.probability.max() == pytest.approx(1.0)


def test_probabilities_equal_plain_raking(spark):
    # made-up documents: every source, language and topic together, unevenly many of each
    draw, topics = np.random.default_rng(2), {"prose": 0.7, "legal": 0.3}
    languages, words = {"en": 0.5, "de": 0.3, "fr": 0.2}, {"prose": "a b\nc d", "legal": "no licence\nfor this"}
    cells = np.array(list(itertools.product(range(4), range(3), range(2))))
    copies = draw.integers(20, 40, len(cells))
    rows = [
        (words[list(topics)[t]], list(languages)[lang], f"s{s}") for (s, lang, t), n in zip(cells, copies, strict=True) for _ in range(n)
    ]
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    found = mixing.mix_to_targets(docs, languages, topics, keep=0.2, tolerance=1e-12, sweeps=200).toPandas()
    assert set(found.tokens) == {4}
    tokens = np.zeros((4, 3, 2))
    tokens[tuple(cells.T)] = 4 * copies
    natural = tokens.sum(axis=(1, 2)) ** 0.85
    targets = natural / natural.sum(), np.array([*languages.values()]), np.array([*topics.values()])
    raked = tokens / tokens.sum()
    for axis in [0, 1, 2] * 200:
        others = tuple({0, 1, 2} - {axis})
        raked *= np.expand_dims(targets[axis] / raked.sum(axis=others), others)
    factors = raked / tokens
    for (s, language, topic), own in found.groupby(["source", "language", "topic"]):
        want = factors[int(s[1]), list(languages).index(language), list(topics).index(topic)] / factors.max()
        assert own.probability.tolist() == pytest.approx([want] * len(own), rel=1e-6)


def test_one_document_of_a_rare_language_does_not_empty_the_sample(spark):
    # made-up documents: two common languages, and a single text in a third
    rows = [(k, "a b c d e", "en" if k % 2 else "de", f"s{k % 3}") for k in range(3000)] + [(3000, "a b c d e", "pt", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    languages = {"en": 0.7, "de": 0.2, "other": 0.1}
    mixed = mixing.mix_to_targets(docs, languages, {"prose": 1.0}, source_power=1.0)
    found = mixed.toPandas()
    assert (found.tokens * found.probability).sum() == pytest.approx(0.5 * found.tokens.sum(), rel=1e-3)
    assert found.probability[found.language == "other"].tolist() == pytest.approx([1.0])
    report = mixing.expected_shares(mixed, languages, {"prose": 1.0}, 1.0).where("kind = 'language'").toPandas()
    share, shortfall = (dict(zip(report.value, report[c], strict=True)) for c in ("share", "shortfall"))
    assert share["en"] / share["de"] == pytest.approx(3.5, rel=1e-3)
    assert shortfall["other"] == pytest.approx(0.1 - 5 / (0.5 * 15005), abs=1e-4)


def test_mixing_keeps_odd_rows_and_empty_tables(odd_documents, no_documents):
    mixed = mixing.mix_to_targets(odd_documents)
    assert mixed.count() == odd_documents.count()
    assert mixed.select("document.*").columns == odd_documents.columns
    assert mixed.where("probability is null or sampled is null").count() == 0
    assert mixing.mix_to_targets(no_documents).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_no_cut_has_a_smaller_largest_shard(seed):
    draw = np.random.default_rng(seed)
    sizes, shards = draw.integers(1, 30, draw.integers(1, 9)).tolist(), int(draw.integers(1, 5))

    def largest(cuts):
        return max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))

    best = min(map(largest, itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)))
    assert largest(sharding.cut_points(sizes, shards)) == best


def test_shards_hold_equal_texts_together_without_gaps(odd_documents, no_documents):
    found = sharding.shard_documents(odd_documents, 3).toPandas()
    assert len(found) == 12 and found.text_crc32.notna().all()
    assert (found.groupby("text_crc32").shard.nunique() == 1).all()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.shard_documents(no_documents, 3).count() == 0


def test_packing_is_a_round_trip(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.TOKENIZER_FILE)
    found = packing.pack_documents(odd_documents, path, 64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for row in odd_documents.where("doc_id < 10").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = found[found.doc_id == row.doc_id].sort_values("piece")
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + 64].tobytes()) for a in range(0, len(ids), 64)]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 64
    assert packing.pack_documents(no_documents, path).count() == 0


@pytest.mark.parametrize("text", ["A <|endoftext|> b", "a\x01b \x01 c.", "It's 3,000.5!! «Ça»., x.", " wide space"])
def test_cached_ids_equal_those_of_the_whole_text(text, tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.TOKENIZER_FILE)
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.ChunkIds(path).encode(text), "<u4").tolist() == ids


def test_cached_ids_are_exact_in_all_scripts(tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.TOKENIZER_FILE)
    whole, cached, draw = Tokenizer.from_file(path), packing.ChunkIds(path), random.Random(1)
    letters, others = "abXYZİıßŁÉéñÀǅΐΣςאבתกขด่해한글日本かカŢẞfiⅣ²ʰͅ", "\u0301\u0308'’-.,;!?30\n\t \u00a0\u3000"
    for text in ["ALİ,", "Ali.İ.", *("".join(draw.choices(letters + others, k=draw.randrange(1, 9))) + draw.choice(".,") for _ in range(5000))]:
        found = np.frombuffer(cached.encode(text), "<u4").tolist()
        assert found == whole.encode(text, add_special_tokens=False).ids, text


def test_plans_use_every_piece_once_and_fill_exact_gaps():
    counts = {7: 3, 5: 2, 3: 4, 2: 5, 1: 1}
    plan = packing.plan_sequences(counts, 10)
    used = {n: sum(copies * parts.count(n) for copies, parts in plan) for n in counts}
    assert used == counts and sum(copies for copies, _ in plan) == -(-54 // 10)


def test_token_counts_equal_the_best_of_all_splits(spark, odd_documents, no_documents, tokenizer_dir):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁ab": -4.0, "bab": -4.2, "▁a": -3.3}
    trie = token_counts.WordTrie(scores)

    def best(word):
        splits = [(0.0, 0)] if not word else []
        for k in range(1, len(word) + 1):
            if word[:k] in scores:
                splits.append((scores[word[:k]] + best(word[k:])[0], 1 + best(word[k:])[1]))
        return max(splits, default=(-1e9, 0))

    for letters in itertools.chain(*(itertools.product("ab", repeat=n) for n in range(1, 8))):
        assert trie.count("".join(letters)) == best("▁" + "".join(letters))[1]
    path = os.path.join(tokenizer_dir, token_counts.TOKENIZER_FILE)
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(odd_documents, path).collect()}
    assert found[4] == found[5] == found[6] == (0, 0) and found[7][0] == 3 and found[9][1] > 16000
    assert token_counts.count_tokens(no_documents, path).count() == 0
