"""Language identification with hyperdimensional profiles of letter trigrams.

Every letter has a random vector of +1 and -1.  A trigram's vector is the product of its letters'
vectors, each rotated by the letter's place, so that order counts.  A text is the sum of its
trigrams' vectors, a language the sum over its training texts, and a text gets the language whose
vector has the largest cosine with its own.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.session import read_table

DIMENSIONS = 1024
UNDETERMINED = "und"
_BLOCK_LETTERS = 1 << 19
# Trigram counts of texts held at once.
_TABLE_COUNTS = 1 << 23


@cache
def _letter_vector(letter: int) -> np.ndarray:
    """Random signs of a letter; zero (no letter) has a vector too."""
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


@cache
def _letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text with 0 for all that is no letter, and 0 at both ends."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_letter_table()[points], points, 0)


def _blocks(texts: list[str | None]):
    """Texts in runs of bounded length: (first, letters of each)."""
    first, own, size = 0, [], 0
    for k, text in enumerate(texts):
        own.append(_letters(text or ""))
        size += len(own[-1])
        if size >= _BLOCK_LETTERS or k == len(texts) - 1:
            yield first, own
            first, own, size = k + 1, [], 0


def _distinct(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values below ``size`` and the place of each value among them."""
    if size > 1 << 22:
        return np.unique(values, return_inverse=True)
    there = np.zeros(size, bool)
    there[values] = True
    return np.flatnonzero(there), (np.cumsum(there) - 1)[values]


def bundle(letters: list[np.ndarray], rows: np.ndarray, height: int) -> np.ndarray:
    """Sum the trigram vectors of texts into ``height`` vectors; text k counts towards ``rows[k]``."""
    flat = np.concatenate(letters)
    row = np.repeat(rows, [len(x) for x in letters])
    inside = (flat[1:-1] > 0) & (row[:-2] == row[2:])
    alphabet, places = _distinct(flat, 0x110000)
    width = len(alphabet)
    codes = ((places[:-2] * width + places[1:-1]) * width + places[2:])[inside]
    if not len(codes):
        return np.zeros((height, DIMENSIONS), np.float32)
    trigrams, column = _distinct(codes, width**3)
    result = np.zeros((height, DIMENSIONS), np.float32)
    # many short texts in large alphabets share few trigrams, so the table of counts is cut into columns
    step = min(8192, max(64, _TABLE_COUNTS // height))
    row = row[1:-1][inside]
    if len(trigrams) > step:
        order = np.argsort(column)
        row, column = row[order], column[order]
    signs = np.array([_letter_vector(int(a)) for a in alphabet], np.int8)
    first, middle = np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1)  # a letter is rotated by its place
    for start in range(0, len(trigrams), step):
        part = trigrams[start:start + step]
        own = slice(*np.searchsorted(column, (start, start + step))) if len(trigrams) > step else slice(None)
        counts = np.bincount(row[own] * len(part) + column[own] - start, minlength=height * len(part))
        vectors = first[part // width**2] * middle[part // width % width] * signs[part % width]
        result += counts.reshape(height, -1).astype(np.float32) @ vectors.astype(np.float32)
    return result


def language_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Unit vectors of all languages in ``docs`` (``text`` and ``lang``, null languages left out).

    Every task sends one vector for each language it met, and Spark adds them up.
    """
    def run(frames):
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for first, letters in _blocks(frame["text"].tolist()):
                names, rows = np.unique(frame["lang"].to_numpy()[first:first + len(letters)].astype(str), return_inverse=True)
                order = np.argsort(rows, kind="stable")
                vectors = bundle([letters[k] for k in order], rows[order], len(names))
                for name, vector in zip(names.tolist(), vectors.astype(float), strict=True):
                    sums[name] = sums.get(name, 0) + vector
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())})

    parts = docs.select("text", "lang").dropna().mapInPandas(run, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    found = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("v")).orderBy("lang").collect()
    vectors = np.array([[v["value"] for v in r["v"]] for r in found]).reshape(len(found), DIMENSIONS)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return [r["lang"] for r in found], vectors / np.where(lengths > 0, lengths, 1)


def identify_languages(docs: DataFrame, names: list[str], profiles: np.ndarray) -> DataFrame:
    """The nearest language of every text: ``doc_id``, ``lang_pred`` and its cosine as ``score``.

    Only ``text`` is an input of the prediction.  Texts without a letter, empty and null ones
    included, are "und" with score 0, and so is every text where there are no profiles.  Negative
    cosines count as 0.  Equal cosines go to the language that comes first in the alphabet.
    """
    def run(batches):
        for batch in batches:
            predicted, scores = [], []
            for _, letters in _blocks(batch.column("text").to_pylist()):
                vectors = bundle(letters, np.arange(len(letters)), len(letters))
                lengths = np.linalg.norm(vectors, axis=1)
                cosines = (vectors @ profiles.T) / np.where(lengths > 0, lengths, 1)[:, None] if names else None
                for k, own in enumerate(letters):
                    best = int(cosines[k].argmax()) if names and own.any() else None
                    predicted.append(UNDETERMINED if best is None else names[best])
                    scores.append(0.0 if best is None else float(np.clip(cosines[k, best], 0, 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(predicted, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a row belongs to the third of documents that profiles are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents``, with profiles from all rows outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    names, profiles = language_profiles(docs.where(~in_held_out_fold(F.col("doc_id"))))
    return identify_languages(docs, names, profiles).select(
        "doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
