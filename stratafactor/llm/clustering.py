"""Centroid clustering of vectors, exact in integers, with distance bounds that skip most work.

Every vector keeps an upper bound on the distance to its own centroid and a lower bound on the
distance to each other one, with the round in which each was last measured.  The centroids of all
rounds are kept too, so a bound is loosened by how far its centroid lies from where it stood when the
bound was measured.  That is never more than the sum of the single moves since, so bounds stay tight
when centroids go back and forth.  Distances are measured again only where the bounds overlap.

A round is one pass over the vectors, written as a table with the new bounds.  What each batch of
vectors adds to a cluster and takes from it travels in the same table, so new centroids need no second
pass over the vectors.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.session import discard, new_work_folder, read_table, write_and_read

GRID = 1024
# Distances of integers up to here are exact in 64 bits for up to 500 components.
LARGEST = 2**26
# Share by which rounding can change a bound; bounds closer than that are measured.
ROUNDING = 1e-12

_CHANGE = pa.struct([("cluster", pa.int32()), ("count", pa.int64()), ("total", pa.list_(pa.int64()))])
_ROUND = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("vector", pa.list_(pa.int32())),
        ("cluster", pa.int32()),
        ("upper", pa.float64()),
        ("upper_round", pa.int32()),
        ("lower", pa.list_(pa.float64())),
        ("lower_round", pa.list_(pa.int32())),
        ("distance", pa.int64()),
        ("changes", pa.list_(_CHANGE)),
    ]
)
_ROUND_SCHEMA = (
    "vec_id long, vector array<int>, cluster int, upper double, upper_round int, lower array<double>, "
    "lower_round array<int>, distance long, changes array<struct<cluster: int, count: long, total: array<long>>>"
)


def grid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``(vec_id, vector)``: usable vectors with each component x as the integer floor(1024 x).

    Vectors that are null, have another length or hold null or non-finite components are left out.
    Components beyond 65,536 fail the job, as their squared distances would not fit 64 bits.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    on_grid = lambda v: F.when(F.abs(v) < LARGEST // GRID, F.floor(v * GRID).cast("int")).otherwise(
        F.raise_error(F.lit("a vector has components too large to cluster")).cast("int")
    )
    return (
        vectors.where((F.size("embedding") == dimensions) & usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, on_grid).alias("vector"))
    )


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ``{seed}:{vec_id}`` has the smallest SHA-256, in the order of these hashes."""
    mark = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(mark, "vector").limit(count).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    n, width = values.shape
    ends = pa.array(np.arange(n + 1, dtype=np.int32) * np.int32(width))
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel(), kind))


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.square(vectors - centroid).sum(axis=1)


def _nearest(vectors, cluster, upper, upper_round, lower, lower_round, history: np.ndarray, measure_all: bool):
    """Assign vectors to the nearest of the newest centroids, changing all state arrays in place.

    Ties go to the smaller number.  With ``measure_all`` every vector's own distance is measured.
    """
    now, places = len(history) - 1, np.arange(len(vectors))
    drift = np.sqrt(np.square((history - history[-1]).astype(float)).sum(axis=2))
    loosened = drift[lower_round, np.arange(len(history[-1]))]
    far = lower - loosened - ROUNDING * (lower + loosened)

    def in_doubt(near):
        doubt = far <= near[:, None] * (1 + ROUNDING)
        doubt[places, cluster] = False
        return doubt

    doubtful = in_doubt(upper + drift[upper_round, cluster])
    measured = np.flatnonzero((doubtful.any(axis=1) | measure_all) & (upper_round < now))
    own = np.zeros(len(vectors), np.int64)
    own[measured] = np.square(vectors[measured] - history[-1][cluster[measured]]).sum(axis=1)
    upper[measured], upper_round[measured] = np.sqrt(own[measured]), now
    lower[measured, cluster[measured]] = upper[measured]
    lower_round[measured, cluster[measured]] = now
    doubtful &= in_doubt(np.where(upper_round == now, upper, np.inf))
    best, chosen = own.copy(), cluster.copy()
    for number, centroid in enumerate(history[-1]):
        rows = np.flatnonzero(doubtful[:, number])
        if not len(rows):
            continue
        found = _squared(vectors[rows], centroid)
        lower[rows, number], lower_round[rows, number] = np.sqrt(found), now
        closer = (found < best[rows]) | ((found == best[rows]) & (number < chosen[rows]))
        best[rows[closer]], chosen[rows[closer]] = found[closer], number
    moved = np.flatnonzero(chosen != cluster)
    cluster[moved] = chosen[moved]
    upper[moved] = np.sqrt(best[moved])
    return best, moved


def _changes(vectors: np.ndarray, old: np.ndarray, new: np.ndarray) -> list[dict]:
    """What each cluster gains: number and sum of the vectors that join it less those that leave."""
    found = []
    for number in np.union1d(old[old >= 0], new).tolist():
        joins, leaves = vectors[new == number], vectors[old == number]
        total = joins.sum(axis=0) - leaves.sum(axis=0)
        found.append({"cluster": number, "count": len(joins) - len(leaves), "total": total.tolist()})
    return found


def _assign(vectors: DataFrame, history: np.ndarray, last: bool) -> DataFrame:
    """One pass: the state of every vector under the newest centroids."""
    k, first = len(history[-1]), len(history) == 1

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = _matrix(batch, "vector").astype(np.int64)
            if first:
                cluster, before = np.zeros(n, np.int32), np.full(n, -1)
                upper, upper_round = np.full(n, np.inf), np.full(n, -1, np.int32)
                lower, lower_round = np.zeros((n, k)), np.zeros((n, k), np.int32)
            else:
                cluster, upper, upper_round = (
                    batch.column(c).to_numpy().copy() for c in ("cluster", "upper", "upper_round")
                )
                lower, lower_round = _matrix(batch, "lower").copy(), _matrix(batch, "lower_round").copy()
                before = cluster.copy()
            distance, moved = _nearest(x, cluster, upper, upper_round, lower, lower_round, history, first or last)
            if first:
                moved = np.arange(n)
            changes = _changes(x[moved], before[moved], cluster[moved]) if len(moved) else None
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("vector"),
                    pa.array(cluster, pa.int32()),
                    pa.array(upper),
                    pa.array(upper_round, pa.int32()),
                    _lists(lower, pa.float64()),
                    _lists(lower_round, pa.int32()),
                    pa.array(distance),
                    pa.array([changes] + [None] * (n - 1), pa.list_(_CHANGE)),
                ],
                schema=_ROUND,
            )

    return vectors.mapInArrow(run, _ROUND_SCHEMA)


def _add_changes(assigned: DataFrame, counts: np.ndarray, totals: np.ndarray) -> None:
    """Bring the size and vector sum of each cluster up to date."""
    changes = assigned.where("changes is not null").select(F.inline("changes"))
    for cluster, count in changes.groupBy("cluster").agg(F.sum("count")).collect():
        counts[cluster] += count
    sums = changes.select("cluster", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    for cluster, place, total in sums.collect():
        totals[cluster, place] += total


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to centroids that are moved to their vectors' mean ``rounds`` times.

    Reads ``vec_id`` and ``embedding`` and ignores all other columns; :func:`grid_vectors` says which
    vectors take part and how they become integers.  Returns ``(vec_id, cluster, distance)`` with the
    squared distance on that grid, one row for each row that takes part, and the final centroids.
    Ties go to the centroid with the smaller number, and a centroid without vectors stays where it is.
    Repeated rows count each time, also as first centroids.  Fewer vectors than ``clusters`` make fewer
    centroids; an empty table gives an empty result.

    The Spark driver holds the centroids of all rounds: clusters x rounds x dimensions numbers.
    """
    spark = vectors.sparkSession
    state = grid_vectors(vectors, dimensions)
    centroids = first_centroids(state, clusters, seed).reshape(-1, dimensions)
    if not len(centroids):
        return state.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    history, folder, settled = [centroids], None, False
    counts, totals = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
    for number in range(rounds + 1):
        last = number == rounds or settled
        older, folder = folder, new_work_folder(spark, "clusters")
        state = write_and_read(_assign(state, np.array(history), last), folder)
        if older:
            discard(spark, older)
        if last:
            break
        _add_changes(state, counts, totals)
        moved = np.where(counts[:, None] > 0, totals // np.maximum(counts, 1)[:, None], history[-1])
        # centroids that stay where they are would be given the same vectors in all further rounds
        settled = np.array_equal(moved, history[-1])
        history.append(moved)
    return state.select("vec_id", "cluster", "distance"), history[-1]


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the whole ``embeddings`` table after ten rounds, and how tight they are.

    One row per vector that takes part: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia`` and
    ``inertia`` (distances added up over the cluster and over all) and ``centroid_sha256`` of the
    centroid's components, as decimal integers joined by commas.
    """
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    marks = [
        (number, hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
        for number, centroid in enumerate(centroids)
    ]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    each = sums.join(spark.createDataFrame(marks, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(each), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )
