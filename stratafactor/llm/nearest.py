"""Approximate nearest neighbours by cosine, found along shifted space-filling curves.

1. Vectors are projected to a few random directions and ordered along a Hilbert curve, several
   times with other directions and another shift each time.
2. Quantiles of the keys cut every curve into ranges, which Spark deals out.  A query looks at its
   own range and the two beside it.
3. The finds of all curves are merged and ranked by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratafactor.session import materialize, read_table

CURVES = 24
DIRECTIONS, BITS = 8, 7
RANGES = 64
LEAST_RANGE_ROWS = 64
CELL_ROWS = 8192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer grid cells, one row of coordinates each.

    Works down the bits of all coordinates at once: each level mirrors or swaps the part of the
    grid below it, so that the curve enters where it left the part before.  The Gray code of the
    turned coordinates, read level by level, is the position.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """One Hilbert key per vector (row) and curve (column), for vectors of any length but zero."""
    size = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    draw = np.random.default_rng(size)
    keys = np.empty((len(vectors), CURVES), np.int64)
    for curve in range(CURVES):
        directions, _ = np.linalg.qr(draw.normal(size=(size, min(size, DIRECTIONS))))
        spread = unit @ directions * np.sqrt(size) / 6 + 0.5 + draw.uniform(-0.1, 0.1, directions.shape[1])
        keys[:, curve] = hilbert_keys(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1), BITS)
    return keys


def _stacked(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f8").reshape(len(column), -1)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the length that most rows have."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (common["size"] if common else 0))


def _on_curves(rows: DataFrame) -> DataFrame:
    def run(frames):
        for frame in frames:
            if len(frame):
                vectors = np.array(frame["embedding"].tolist(), "<f8")
                yield pd.DataFrame(
                    {
                        "vec_id": frame["vec_id"],
                        "place": frame["place"],
                        "query": frame["query"],
                        "vector": [v.tobytes() for v in vectors],
                        "curve_keys": curve_keys(vectors).tolist(),
                    }
                )

    return rows.mapInPandas(run, "vec_id long, place int, query boolean, vector binary, curve_keys array<long>")


def _best_in_cell(k: int):
    def best(frame: pd.DataFrame) -> pd.DataFrame:
        asked, there = frame[frame["query"]], frame[~frame["query"]]
        found = []
        if len(asked) and len(there):
            a, b = _stacked(asked["vector"]), _stacked(there["vector"])
            lengths = np.sqrt(np.einsum("ij,ij->i", b, b))
            ids = there["vec_id"].to_numpy()
            for query, vector in zip(asked["vec_id"], a, strict=True):
                others = ids != query
                near = (b @ vector) / lengths
                near[~others] = -np.inf
                limit = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                at = np.flatnonzero((near >= limit - 1e-9 * abs(limit)) & others if limit > -np.inf else others)
                scores = np.einsum("ij,j->i", b[at], vector) / (lengths[at] * np.sqrt(np.einsum("j,j->", vector, vector)))
                order = np.lexsort((ids[at], -scores))[:k]
                found += [(query, ids[at][i], scores[i]) for i in order]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return best


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, ranges: int = RANGES) -> DataFrame:
    """The ``k`` nearest rows found for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  ``is_query`` is a
    condition on ``vec_id``.  Nearness is the cosine of the original vectors in double precision,
    ties go to the smaller id, and a query never finds itself.  Vectors that are null, zero, of
    an unusual length, or hold null or non-finite values take no part.

    Every vector is indexed.  Of equal vectors the k + 1 smallest ids are, because no other can
    be among the nearest k; a row given several times counts once.

    Each of the 24 curves is cut into ``ranges`` parts of equal size, but none of less than 64 rows, and a
    query sees three parts of each: about a twentieth of the rows by default.  With up to two parts it sees all
    rows and the result is exact.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = _usable(vectors).withColumn("query", is_query).withColumn("place", F.dense_rank().over(same))
    asked = _usable(vectors).where(is_query).withColumn("query", F.lit(True)).withColumn("place", F.lit(0))
    indexed = rows.where(F.col("place") <= k + 1).dropDuplicates(["embedding", "vec_id"]).withColumn("query", F.lit(False))
    points = materialize(_on_curves(indexed.unionByName(asked)), "curves")

    count = points.where("not query").count()
    ranges = max(1, min(ranges, count // LEAST_RANGE_ROWS))
    salts = max(1, -(-count // (ranges * CELL_ROWS)))
    keys = points.where("not query").select(F.posexplode("curve_keys").alias("curve", "key"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = {r[0]: r[1] for r in keys.groupBy("curve").agg(F.percentile_approx("key", shares, 10_000)).collect()}
    bounds = F.array(*[F.array(*[F.lit(x) for x in cuts.get(c, [0])[: ranges - 1]]).cast("array<long>") for c in range(CURVES)])

    placed = points.select("vec_id", "query", "vector", F.posexplode("curve_keys").alias("curve", "key")).withColumn(
        "range", F.size(F.filter(F.get(bounds, F.col("curve")), lambda cut: cut < F.col("key")))
    )
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int")
    there = placed.where("not query").withColumn("salt", salt)
    beside = F.sequence(F.greatest(F.col("range") - 1, F.lit(0)), F.least(F.col("range") + 1, F.lit(ranges - 1)))
    looking = placed.where("query").withColumn("range", F.explode(beside)).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    found = (
        there.unionByName(looking)
        .groupBy("curve", "range", "salt")
        .applyInPandas(_best_in_cell(k), "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every row whose vec_id is divisible by 50."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
