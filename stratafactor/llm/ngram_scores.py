"""Language-model scores: word pairs, words and a uniform share, mixed by deleted interpolation.

The probability of a word is a mixture of its share after the word before it, its share of all
words, and an equal share for every known word and one unknown.  The mixture weights depend on how
often the word before occurs, and are learned by expectation maximisation on training documents
held back from the counts.

Counts are spread over the cluster.  Each block of documents sends the distinct words and pairs it
holds, once and in compressed form, to the owners of their hash ranges, and gets their counts back
in the order in which it sent them.  No task or driver ever holds the counts of the whole corpus.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.llm.exchange import pack_for_owners, unpack_sorted
from stratafactor.llm.words import mixed, split_words
from stratafactor.session import materialize, read_table

BLOCK_TOKENS = 400_000
OWNER_BYTES = 1 << 28
BUCKETS = 24
UNSEEN, TRAINING, HELD_BACK = 0, 1, 2
_END = b"\n"
_PRIOR = np.array([0.1, 0.5, 0.4])  # uniform share, words, pairs: the start, and all there is without held-back text


class _Block:
    """Words of a run of documents as integers, with the order in which counts are exchanged.

    Tokens are sorted by the pair they end, so all that is known of a pair is repeated for its
    tokens without looking anything up: ``text`` tells whose token it is.
    """

    def __init__(self, texts: list[list[bytes]], owners: int, pair_bits: int):
        number = defaultdict(count().__next__)
        flat = [word for text in texts for word in (*text, _END)]
        word = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
        del flat
        self.lengths = np.array([len(t) + 1 for t in texts])
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number))
        shift = len(texts).bit_length()
        tokens = (np.roll(word, 1) * len(keys) + word) << shift
        tokens |= np.repeat(np.arange(len(texts)), self.lengths)
        tokens.sort()
        self.text = tokens & ((1 << shift) - 1)
        tokens >>= shift
        first = np.flatnonzero(np.diff(tokens, prepend=-1))
        self.tokens = np.diff(first, append=len(tokens))
        self.before, self.word = np.divmod(tokens[first], len(keys))
        pair_keys = mixed(keys[self.before] * np.uint64(0x9E3779B97F4A7C15) + keys[self.word]) >> np.uint64(64 - pair_bits)
        self.sent = {"word": pack_for_owners(keys, owners, 64), "pair": pack_for_owners(pair_keys, owners, pair_bits)}

    def lists(self, counted: np.ndarray) -> list[dict]:
        """What each owner gets: coded keys, and how often they occur in the texts marked in ``counted``."""
        pairs = np.add.reduceat(counted[self.text].astype(np.int64), np.cumsum(self.tokens) - self.tokens)
        words = np.bincount(self.word, pairs, len(self.sent["word"][0]))
        lists = defaultdict(dict)
        for name, counts in (("word", words), ("pair", pairs)):
            order, parts = self.sent[name]
            counts = counts[order].astype("<u4")
            for owner, start, end, code in parts:
                lists[owner] |= {f"{name}_keys": code, f"{name}_counts": _squeeze(counts[start:end])}
        return [{"owner": owner, **own} for owner, own in lists.items()]

    def answered(self, name: str, answers: dict[int, bytes]) -> np.ndarray:
        """Counts by word or pair, from the owners' answers in sending order."""
        order, parts = self.sent[name]
        counts = np.zeros(len(order), np.int64)
        for owner, start, end, _ in parts:
            counts[order[start:end]] = np.frombuffer(zlib.decompress(answers[owner]), "<u8")
        return counts

    def sums(self, by_pair: np.ndarray) -> np.ndarray:
        """Sum over the tokens of each text of a value that depends on the pair."""
        return np.bincount(self.text, np.repeat(by_pair, self.tokens), len(self.lengths))


def _squeeze(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.tobytes(), 1)


_LISTS = "array<struct<owner: int, word_keys: binary, word_counts: binary, pair_keys: binary, pair_counts: binary>>"
_LISTS_ARROW = pa.list_(
    pa.struct([("owner", pa.int32()), *((f"{n}_{k}", pa.binary()) for n in ("word", "pair") for k in ("keys", "counts"))])
)


def pair_key_bits(text_bytes: int) -> int:
    """Width of the keys of word pairs for a corpus of this size.

    It leaves 2^16 keys or more for each word, counted at six bytes, so at any size about one pair in
    65,000 at most shares its count with another.
    """
    return min(max(44, (text_bytes // 6).bit_length() + 16), 64)


def _blocks(docs: DataFrame, owners: int, pair_bits: int) -> DataFrame:
    """Documents gathered in blocks, held-back ones apart, with the lists each block sends."""

    def run(batches):
        task, number = TaskContext.get().partitionId(), 0
        waiting = {False: ([], [], [], 0), True: ([], [], [], 0)}

        def finished(held_back: bool):
            nonlocal number
            ids, roles, texts, _ = waiting[held_back]
            waiting[held_back] = ([], [], [], 0)
            lists = _Block(texts, owners, pair_bits).lists(np.array(roles) != UNSEEN)
            number += 1
            packed = zstandard.compress(b"\n".join(b" ".join(t) for t in texts), 3)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([(task << 32) + number], pa.int64()),
                    pa.array([held_back]),
                    pa.array([ids], pa.list_(pa.int64())),
                    pa.array([packed], pa.binary()),
                    pa.array([lists], _LISTS_ARROW),
                ],
                ["block", "held_back", "doc_ids", "texts", "sent"],
            )

        for batch in batches:
            for doc_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "role", "text")), strict=True):
                words = split_words(text)
                ids, roles, texts, size = waiting[role == HELD_BACK]
                ids.append(doc_id)
                roles.append(role)
                texts.append(words)
                waiting[role == HELD_BACK] = (ids, roles, texts, size + len(words) + 1)
                if size + len(words) + 1 >= BLOCK_TOKENS:
                    yield finished(role == HELD_BACK)
        for held_back in (False, True):
            if waiting[held_back][0]:
                yield finished(held_back)

    return docs.mapInArrow(run, f"block long, held_back boolean, doc_ids array<long>, texts binary, sent {_LISTS}")


def _answers(lists: pd.DataFrame) -> pd.DataFrame:
    """One owner's work: total counts for every list, with and without the held-back documents."""
    held_back = lists["held_back"].to_numpy()
    result = {"block": lists["block"], "owner": lists["owner"]}
    totals = np.zeros((len(lists), 4), np.int64)
    for name in ("word", "pair"):
        given = [k is not None for k in lists[f"{name}_keys"]]
        keys = [unpack_sorted(k) if g else np.empty(0, np.uint64) for k, g in zip(lists[f"{name}_keys"], given, strict=True)]
        own = [np.frombuffer(zlib.decompress(c), "<u4") if g else np.empty(0, "<u4") for c, g in zip(lists[f"{name}_counts"], given, strict=True)]
        sizes = [len(k) for k in keys]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        own = np.concatenate(own).astype(np.int64)
        every = np.bincount(place, own).astype("<u8")
        fewer = np.bincount(place, own * ~np.repeat(held_back, sizes)).astype("<u8")
        if name == "word":
            totals[0] = every.sum(), (every > 0).sum(), fewer.sum(), (fewer > 0).sum()
        starts = np.cumsum([0, *sizes])
        for kind, counts in (("all", every), ("rest", fewer)):
            result[f"{name}_{kind}"] = [
                _squeeze(counts[place[a:b]]) if g and (kind == "all" or h) else None
                for a, b, g, h in zip(starts[:-1], starts[1:], given, held_back, strict=True)
            ]
    return pd.DataFrame(result | dict(zip(("tokens", "types", "rest_tokens", "rest_types"), totals.T, strict=True)))


_ANSWERS = (
    "block long, owner int, word_all binary, word_rest binary, pair_all binary, pair_rest binary, "
    "tokens long, types long, rest_tokens long, rest_types long"
)


def _shares(block: _Block, words: np.ndarray, pairs: np.ndarray, tokens: int, types: int):
    """For each distinct pair: the bucket of its first word, and the three shares of its second."""
    before = words[block.before]
    bucket = np.where(before > 0, np.log2(np.maximum(before, 1)).astype(int) + 1, 0).clip(0, BUCKETS - 1)
    uniform = np.full(len(before), 1 / (types + 1))
    return bucket, np.stack([uniform, words[block.word] / max(tokens, 1), pairs / np.maximum(before, 1)], axis=1)


def _with_answers(blocks: DataFrame, answers: DataFrame, kind: str) -> DataFrame:
    gathered = answers.select(
        "block", F.struct("owner", F.col(f"word_{kind}").alias("word"), F.col(f"pair_{kind}").alias("pair")).alias("answer")
    )
    # one answer per owner: together as many counts as the block has distinct words and pairs
    return blocks.select("block", "doc_ids", "texts").join(
        gathered.groupBy("block").agg(F.collect_list("answer").alias("answers")), "block"
    )


def _reopened(batches, owners: int, pair_bits: int):
    """Blocks as they were sent, with the counts of their words and pairs."""
    for batch in batches:
        for k in range(batch.num_rows):
            ids, packed, answers = (batch.column(c)[k].as_py() for c in ("doc_ids", "texts", "answers"))
            texts = [t.split() for t in zstandard.decompress(packed).split(b"\n")]
            block = _Block(texts, owners, pair_bits)
            counts = [block.answered(n, {a["owner"]: a[n] for a in answers}) for n in ("word", "pair")]
            yield ids, block, *counts


def learn_weights(histogram: pd.DataFrame, rounds: int = 40) -> np.ndarray:
    """Mixture weights by bucket from held-back tokens: ``bucket``, three shares ``s0..s2``, ``tokens``.

    A bucket's weights start from, and lean with the strength of ten tokens on, the weights that
    fit all buckets together, so buckets without text have weights too.  Nothing is known of pairs after
    a word that never occurs (bucket 0), so their weight goes to the other two shares.
    """
    shares, tokens = histogram[["s0", "s1", "s2"]].to_numpy(float), histogram["tokens"].to_numpy(float)

    def fitted(rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
        weights = prior
        for _ in range(rounds):
            parts = shares[rows] * weights
            parts *= (tokens[rows] / parts.sum(axis=1))[:, None]
            weights = (parts.sum(axis=0) + 10 * prior) / (tokens[rows].sum() + 10)
        return weights

    overall = fitted(np.ones(len(tokens), bool), _PRIOR)
    weights = np.array([fitted(histogram["bucket"].to_numpy() == b, overall) for b in range(BUCKETS)])
    weights[0, 2] = 0
    weights[0] /= weights[0].sum()
    return weights


def score_texts(docs: DataFrame, is_training: Column, owners: int | None = None, size: int = 0) -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``is_training`` holds.

    Reads ``doc_id`` and ``text``; ``is_training`` is a condition on columns of ``docs``.  Tokens
    are words between ASCII white space with A-Z lower-cased, then one end, which also stands
    before the first word.  Null and empty texts are an end alone.  One training document in ten
    is held back while the mixture weights are learned; the final counts hold them all.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (add-one smoothed word shares) and ``score``.
    Without training rows every token is unknown.  ``owners`` is the number of hash ranges of the
    counts, by default the shuffle partitions of the session, or more for a corpus with over 256 MB for
    each, since one task counts a whole range in memory.  ``size`` is about the size of the corpus in
    bytes; large ones also get wider keys for word pairs.
    """
    owners = owners or max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // OWNER_BYTES)
    pair_bits = pair_key_bits(size)
    held_back = F.pmod(F.xxhash64("doc_id", F.lit("held back")), F.lit(10)) == 0
    role = F.when(~F.coalesce(is_training, F.lit(False)), UNSEEN).when(held_back, HELD_BACK).otherwise(TRAINING)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), role.alias("role"), F.col("text").cast("binary").alias("text"))
    blocks = materialize(_blocks(rows, owners, pair_bits), "blocks")
    lists = blocks.select("block", "held_back", F.inline("sent"))
    answers = materialize(lists.groupBy("owner").applyInPandas(_answers, _ANSWERS), "counts")
    sums = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types", "rest_tokens", "rest_types"))).first()
    tokens, types, rest_tokens, rest_types = sums

    def tally(batches):
        for _, block, words, pairs in _reopened(batches, owners, pair_bits):
            bucket, shares = _shares(block, words, pairs, rest_tokens, rest_types)
            steps = np.where(shares > 0, np.round(8 * np.log2(np.maximum(shares, 1e-300))), -9999).astype(np.int64)
            frame = pd.DataFrame({"bucket": bucket, "word": steps[:, 1], "pair": steps[:, 2], "tokens": block.tokens})
            found = frame.groupby(["bucket", "word", "pair"], as_index=False).sum()
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    # shares in steps of an eighth of a doubling: the size of the histogram does not follow the corpus
    histogram = (
        _with_answers(blocks.where("held_back"), answers, "rest")
        .mapInArrow(tally, "bucket long, word long, pair long, tokens long")
        .groupBy("bucket", "word", "pair")
        .agg(F.sum("tokens").alias("tokens"))
        .toPandas()
    )
    share = {f"s{k}": np.where(histogram[c] > -9999, 2.0 ** (histogram[c] / 8), 0) for k, c in ((1, "word"), (2, "pair"))}
    weights = learn_weights(histogram.assign(s0=1 / (rest_types + 1), **share))

    def score(batches):
        for ids, block, words, pairs in _reopened(batches, owners, pair_bits):
            bucket, shares = _shares(block, words, pairs, tokens, types)
            known = words[block.word]
            by_text = [
                block.lengths,
                block.sums(known > 0).astype(np.int64),
                np.full(len(ids), tokens),
                block.sums(np.log10((known + 1) / (tokens + types + 1))),
                block.sums(np.log10((shares * weights[bucket]).sum(axis=1))),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *map(pa.array, by_text)],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return _with_answers(blocks, answers, "all").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a row belongs to the seventh of documents that the model never learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every row of ``documents``, learned outside the held-out fold."""
    docs, held_out = read_table(spark, folder, "documents"), in_held_out_fold(F.col("doc_id"))
    files = docs.select("_metadata.file_path", "_metadata.file_size").distinct()
    size = files.agg(F.sum("file_size")).first()[0] or 0
    return score_texts(docs, ~held_out, size=size).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
