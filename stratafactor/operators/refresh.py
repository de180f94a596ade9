"""Bringing user vectors up to date while the item vectors of a trained model stay as they are.

With fixed item vectors the training objective is one small ridge regression per user.  Its sums
of products are plain Spark aggregates; only the small linear systems are solved in Python.  Ratings go
to their user with the item's vector before they are added up: most users have few ratings in any one
task, and their sums of products are many times as wide as a vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


def vector_length(vectors: DataFrame) -> int:
    """Length of the vectors in ``features``; 0 without any."""
    first = vectors.where(F.col("features").isNotNull()).select(F.size("features")).first()
    return first[0] if first else 0


def ridge_sums(rank: int) -> list[Column]:
    """Aggregates of rows ``(rating, features)`` that :func:`ridge_vectors` solves: products and targets."""
    q = [F.get("features", F.lit(i)) for i in range(rank)]
    return [
        F.array(*[F.sum(q[i] * q[j]) for i in range(rank) for j in range(i, rank)]).cast("array<double>").alias("products"),
        F.array(*[F.sum(x * F.col("rating")) for x in q]).cast("array<double>").alias("targets"),
    ]


def ridge_vectors(sums: DataFrame, rank: int, reg: float) -> DataFrame:
    """``sums`` with ``features`` in place of the last two columns, products and targets.

    The vector p minimizes the sum of ``(rating - p.q)^2`` plus ``reg`` times its squared length.
    """
    schema = StructType([*sums.schema[:-2], StructField("features", ArrayType(DoubleType()))])
    names = schema.names
    rows, columns = np.triu_indices(rank)

    def solve(batches):
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            upper, targets = (
                batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(n, -1) for c in ("products", "targets")
            )
            products = np.zeros((n, rank, rank))
            products[:, rows, columns] = products[:, columns, rows] = upper
            fitted = np.linalg.solve(products + reg * np.eye(rank), targets[:, :, None])
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * np.int32(rank))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.ListArray.from_arrays(ends, pa.array(fitted.ravel()))], names
            )

    return sums.mapInArrow(solve, schema)


def refresh_user_vectors(
    valid: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame, trained_at, reg: float = 0.01
) -> DataFrame:
    """New vectors for users who have none or were rated by after ``trained_at``.

    ``valid(user_id, item_id, rating, loaded_at)`` holds each valid rating once; ratings of items
    without a vector are not used.  A vector p minimizes the sum of ``(rating - p.q)^2`` over all
    the user's usable ratings plus ``reg`` times its squared length.  Output ``(user_id, status,
    n_ratings, features)`` with status 'new' (no vector before) or 'updated'.
    """
    rank = vector_length(item_vectors)
    late = F.coalesce(F.col("loaded_at") > F.lit(trained_at), F.lit(False))
    had = user_vectors.select("user_id", F.lit(True).alias("had"))
    sums = (
        valid.join(item_vectors.select("item_id", "features"), "item_id")
        .repartition("user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"), F.max(late).alias("late"), *ridge_sums(rank))
        .join(had, "user_id", "left")
        .where("late or had is null")
        .select("user_id", F.expr("if(had, 'updated', 'new')").alias("status"), "n_ratings", "products", "targets")
    )
    return ridge_vectors(sums, rank, reg)
