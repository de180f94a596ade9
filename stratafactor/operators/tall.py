"""Tall matrices as tables ``(idx, vec array<double>)``: one record per matrix row.

Only matrices whose both sides are a number of vectors (tens to hundreds) reach the driver; the tall
side stays distributed, whatever its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A remainder below this share of the vectors it was left of is rounding error.
ROUNDING = 1e-13

SCHEMA = "idx bigint, vec array<double>"

# Numbers of a tall matrix that a join may send whole to every executor.
SENT_NUMBERS = 1_000_000


def to_join(vectors: DataFrame, n: int, width: int) -> DataFrame:
    """``vectors`` of an n x width matrix as one side of a join, which sends a long one in parts.

    Spark goes by the size in files or in a shuffle, and there a matrix of mostly zeros takes next to nothing.
    """
    return vectors if n * width <= SENT_NUMBERS else vectors.hint("merge")


def vector_batch(key: str, idx: np.ndarray, M: np.ndarray) -> pa.RecordBatch:
    """An Arrow batch ``(key bigint, vec array<double>)`` built from a dense matrix."""
    n, width = M.shape
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * np.int32(width))
    vecs = pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(M, dtype=float).ravel()))
    return pa.RecordBatch.from_arrays([pa.array(idx.astype(np.int64)), vecs], names=[key, "vec"])


def _dense(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vec").flatten().to_numpy().reshape(batch.num_rows, -1)


def from_local(spark: SparkSession, M: np.ndarray) -> DataFrame:
    """The table of a matrix held by the driver."""
    return spark.createDataFrame(pa.Table.from_batches([vector_batch("idx", np.arange(len(M)), M)]))


def random_vectors(spark: SparkSession, n: int, width: int, seed: int) -> DataFrame:
    """An n x width matrix of draws from [-1, 1] that depend on seed and position alone."""
    draws = [F.xxhash64(F.lit(seed), F.lit(j), "id") / F.lit(2.0**63) for j in range(width)]
    return spark.range(n).select(F.col("id").alias("idx"), F.array(*draws).alias("vec"))


def summed(df: DataFrame, key: str, width: int, weight: Column | None = None) -> DataFrame:
    """Sum of the (weighted) vectors of each ``key``, added up before and after the shuffle."""
    item = lambda i: F.col("vec")[i] if weight is None else weight * F.col("vec")[i]
    sums = df.groupBy(F.col(key).alias("idx")).agg(*[F.sum(item(i)).alias(f"s{i}") for i in range(width)])
    return sums.select("idx", F.array(*[f"s{i}" for i in range(width)]).alias("vec"))


def sparse_times(cells: DataFrame, vectors: DataFrame, inner: str, outer: str, width: int) -> DataFrame:
    """Cells ``(row_idx, col_idx, value)`` times a tall matrix, matched on the axis ``inner``."""
    matched = cells.join(vectors.withColumnRenamed("idx", inner), inner)
    return summed(matched, outer, width, F.col("value"))


def padded(vectors: DataFrame, n: int, width: int) -> DataFrame:
    """``vectors`` with zeros at those of the indices 0 to n-1 that it lacks."""
    zeros = F.array_repeat(F.lit(0.0), width)
    every = vectors.sparkSession.range(n).withColumnRenamed("id", "idx")
    return every.join(to_join(vectors, n, width), "idx", "left").select("idx", F.coalesce("vec", zeros).alias("vec"))


def beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """The columns of two tall matrices of equal length side by side."""
    other = right.withColumnRenamed("vec", "_right")
    return left.join(other, "idx").select("idx", F.concat("vec", "_right").alias("vec"))


def times(table: DataFrame, M: np.ndarray) -> DataFrame:
    """The tall matrix times a small one."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield vector_batch("idx", batch.column("idx").to_numpy(), _dense(batch) @ M)

    return table.mapInArrow(run, SCHEMA)


def inner_products(table: DataFrame, M: np.ndarray, m: int = 0) -> np.ndarray:
    """``[Q K]^T K`` for K = table times M and Q the first ``m`` columns of the table."""
    width = M.shape[1]

    def run(batches):
        total = np.zeros((m + width, width))
        for batch in batches:
            if batch.num_rows:
                X = _dense(batch)
                K = X @ M
                total += np.hstack([X[:, :m], K]).T @ K
        yield vector_batch("idx", np.arange(m + width), total)

    found = np.zeros((m + width, width))
    for row in summed(table.mapInArrow(run, SCHEMA), "idx", width).collect():
        found[row["idx"]] = row["vec"]
    return found


def plus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum of two tall matrices that have the same indices."""
    other = right.withColumnRenamed("vec", "_right")
    return left.join(other, "idx").select("idx", F.zip_with("vec", "_right", lambda a, b: a + b).alias("vec"))


def cross_products(left: DataFrame, right: DataFrame, m: int, width: int) -> np.ndarray:
    """``L^T R`` for tall matrices of m and ``width`` columns; indices that only one has count as zero."""
    return inner_products(beside(left, right), np.vstack([np.zeros((m, width)), np.eye(width)]), m)[:m]


def whitening(G: np.ndarray, floor: float = 0.0, rel_tol: float = 1e-7) -> np.ndarray:
    """M for which K M has orthonormal columns, given ``G = K^T K``.

    Directions shorter than ``floor`` or than ``rel_tol`` of the longest one are left out.
    """
    w, U = np.linalg.eigh((G + G.T) / 2)
    keep = w > max(rel_tol**2 * w.max(initial=0.0), floor**2)
    return U[:, keep] / np.sqrt(w[keep])


def orthonormal_rest(table: DataFrame, m: int, width: int):
    """What the last ``width`` columns Z of a table add to its first ``m`` orthonormal columns Q.

    Returns ``(P, G, C)``: P = Q^T Z, the inner products G of the remainder Z - Q P, and C, with which
    the table times C is an orthonormal basis of that remainder.  A remainder that is mere rounding error
    adds nothing.
    """
    C = np.vstack([np.zeros((m, width)), np.eye(width)])
    found = inner_products(table, C, m)
    P, floor = found[:m], ROUNDING * np.sqrt(np.diag(found[m:]).max())
    C[:m] -= P
    G = None
    # the second round removes what rounding left of Q and of the columns in each other
    for _ in range(2):
        found = inner_products(table, C, m)
        left, gram = found[:m], found[m:]
        if G is None:
            G, P = gram, P + left
        C[:m] -= left
        C = C @ whitening(gram - left.T @ left, floor)
        floor = 0.0
        if C.shape[1] == 0:
            break
    return P, G, C
