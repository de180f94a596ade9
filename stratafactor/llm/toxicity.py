"""Toxicity by weak supervision: lexicon and pattern voters, a label model, a linear classifier.

1. Terms that mark toxic texts are mined from a bounded sample of labelled documents: words, the
   stems of words and a few patterns of punctuation.  Each term is one voter.
2. A generative model with a hidden true label explains who speaks where: expectation
   maximisation estimates how often each voter speaks in toxic and in other texts, with the given
   label as one more, fallible voter.  Voters that still agree beyond what the hidden label
   explains are correlated, and share their weight.
3. A logistic regression learns the posterior labels from the voters and scores every text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.session import materialize, read_table

SAMPLE_DOCUMENTS = 20_000
VOTERS = 256
STEM_LETTERS = (4, 5, 6)
PATTERNS = ("!!", "?!", "**", "@#")

_SPACES = bytes(c if chr(c).isalpha() or c >= 128 else 32 for c in range(256))


def text_words(text: str) -> set[bytes]:
    """Distinct lower-cased words of a text, split at everything in ASCII that is no letter."""
    return set(text.lower().encode("utf-8").translate(_SPACES).split())


def word_terms(word: bytes) -> list[str]:
    """The word itself and its stems, each of which can be a voter."""
    letters = word.decode("utf-8")
    return [letters, *(letters[:n] + "-" for n in STEM_LETTERS if len(letters) > n)]


class _Terms(dict):
    """Voters that a word makes speak, looked up once for each distinct word."""

    def __init__(self, index: dict[str, int], limit: int = 500_000):
        super().__init__()
        self.index, self.limit = index, limit

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = tuple(self.index[t] for t in word_terms(word) if t in self.index)
        return value

    def speaking(self, text: str) -> list[int]:
        found = {v for hits in filter(None, map(self.__getitem__, text_words(text))) for v in hits}
        found.update(self.index[p] for p in PATTERNS if p in self.index and p in text)
        return sorted(found)


@dataclass
class ToxicityModel:
    """Weights of the voters and the score of a text in which none speaks."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def _mine_terms(sample: DataFrame, voters: int) -> list[str]:
    """The terms whose presence tells toxic texts from others best, by log-likelihood ratio."""
    def count(frames):
        counts = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                terms = {t for w in text_words(text) for t in word_terms(w)}
                counts[toxic].update(terms | {p for p in PATTERNS if p in text})
        for toxic, own in counts.items():
            yield pd.DataFrame({"term": list(own), "toxic": toxic, "texts": list(own.values())})

    texts = dict(sample.groupBy("toxic").count().collect())
    toxic, other = texts.get(1, 0), texts.get(0, 0)
    if not toxic or not other:
        return []
    a, b = F.col("a") / F.lit(toxic), F.col("b") / F.lit(other)
    both = (F.col("a") + F.col("b")) / F.lit(toxic + other)

    def surprise(share, of: int):
        return F.lit(of) * (
            F.when(share > 0, share * F.log(share / both)).otherwise(0.0)
            + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - both))).otherwise(0.0)
        )

    counted = (
        sample.mapInPandas(count, "term string, toxic int, texts long")
        .groupBy("term")
        .agg(F.sum(F.col("toxic") * F.col("texts")).alias("a"), F.sum((1 - F.col("toxic")) * F.col("texts")).alias("b"))
        .where(F.col("a") >= 2)
        .where(a > 5 * b)
        .withColumn("surprise", surprise(a, toxic) + surprise(b, other))
    )
    return [r["term"] for r in counted.orderBy(F.desc("surprise"), "term").limit(voters).collect()]


def label_posteriors(votes: np.ndarray, labels: np.ndarray, trust: float = 0.97, rounds: int = 30) -> np.ndarray:
    """Probability that each text is toxic, from its 0/1 votes and its given label.

    A hidden true label with conditionally independent voters is fitted by expectation
    maximisation.  The given label is one more voter, right with probability ``trust``, which
    ties the hidden label to its meaning.  The correlation that is left between voters, given the
    hidden label, divides their weight: voters that always speak together count about as one.
    """
    given = np.where(labels == 1, 1.0, -1.0) * np.log(trust / (1 - trust))
    posterior = np.where(labels == 1, trust, 1 - trust)
    weight = np.ones(votes.shape[1])
    for step in range(rounds):
        rates = [(votes.T @ p + 0.05) / (p.sum() + 1.0) for p in (1 - posterior, posterior)]
        prior = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        if step % 10 == 0:
            rest = votes - np.outer(posterior, rates[1]) - np.outer(1 - posterior, rates[0])
            spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
            weight = 1 / np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1).sum(axis=0).clip(1)
        speaks, silent = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        logit = np.log(prior / (1 - prior)) + given + votes @ (weight * speaks) + (1 - votes) @ (weight * silent)
        posterior = 1 / (1 + np.exp(-logit.clip(-30, 30)))
    return posterior


def _logistic(votes: np.ndarray, targets: np.ndarray, ridge: float = 1.0, steps: int = 25):
    """Ridge logistic regression on soft labels by Newton steps; the bias is not penalised."""
    inputs = np.hstack([votes, np.ones((len(votes), 1))])
    penalty = np.full(inputs.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-(inputs @ weights).clip(-30, 30)))
        slope = inputs.T @ (guess - targets) + penalty * weights
        curve = (inputs * (guess * (1 - guess) + 1e-6)[:, None]).T @ inputs + np.diag(penalty)
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, voters: int = VOTERS
) -> ToxicityModel:
    """Learn a model from at most about ``sample_documents`` labelled rows, picked by a hash of doc_id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with null in either are left out).
    Equal texts count once.  Without both kinds of label the model has no voters and scores every
    text 0.
    """
    marked = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna().distinct()
    share = min(1.0, sample_documents / max(1, marked.count()))
    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = materialize(
        docs.select(F.col("doc_id").cast("long"), "text")
        .dropna()
        .join(F.broadcast(picked), "doc_id")  # bounded by sample_documents
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic")),
        "labelled",
    )
    terms = _mine_terms(sample, voters)
    if not terms:
        return ToxicityModel([], np.empty(0), -30.0)
    index = {t: k for k, t in enumerate(terms)}

    def vote(frames):
        speaking = _Terms(index)
        for frame in frames:
            yield pd.DataFrame({"voters": [speaking.speaking(t) for t in frame["text"]], "toxic": frame["toxic"]})

    heard, given = zip(*sample.mapInPandas(vote, "voters array<int>, toxic int").collect(), strict=True)
    votes = np.zeros((len(heard), len(terms)))
    for row, own in enumerate(heard):
        votes[row, own] = 1
    weights, bias = _logistic(votes, label_posteriors(votes, np.array(given)))
    return ToxicityModel(terms, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row of ``docs``: ``doc_id`` and ``score`` from 0 to 1, higher for toxic texts.

    Only ``text`` is an input of the score.  Null and empty texts get the score of a text in
    which no voter speaks.
    """
    index = {t: k for k, t in enumerate(model.terms)}
    weights, bias = model.weights, model.bias

    def run(batches):
        speaking = _Terms(index)
        for batch in batches:
            logits = [
                bias + float(weights[speaking.speaking(text or "")].sum()) if index else bias
                for text in batch.column("text").to_pylist()
            ]
            scores = 1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a row belongs to the fifth of documents whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~in_held_out_fold(F.col("doc_id")))
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id",
        in_held_out_fold(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
