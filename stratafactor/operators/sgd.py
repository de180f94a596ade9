"""The blockwise SGD update: one sequential gradient pass over each block of a stratum.

Within an iteration the ratings used form B blocks that share no user and no item, so blocks
are trained in parallel without locks.  Inside a block the steps are sequential: the k-th
rating ``(i, u, r)`` (k from 1) updates both vectors from their old values,

    eps  = (tau0 + n + k) ** -decay
    e    = r - p_u . q_i
    p_u += 2 eps (e q_i - reg p_u / N_u)
    q_i += 2 eps (e p_u - reg q_i / N_i)

where ``n`` counts ratings used in earlier iterations and ``N_u``, ``N_i`` count each
user's and item's ratings over the whole input.  Summing gradients with a ``groupBy`` would be
batch gradient descent, a different algorithm, hence the ordered per-block pass.

Physical plan: the block's factor rows and ratings are unioned, shuffled once on the block,
and sorted so that each block arrives as its factor rows followed by its ratings in ``seq``
order.  ``mapInArrow`` then streams the partition: only the factors of the current block and
one Arrow batch are held in memory, never a block's ratings.
"""

from __future__ import annotations

from array import array
from operator import mul

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KIND_USER, KIND_ITEM, KIND_RATING = 0, 1, 2

BLOCK_STREAM_SCHEMA = (
    "block int, kind int, ord bigint, user_idx bigint, item_idx bigint, rating double, "
    "n bigint, features array<double>"
)
FACTOR_SCHEMA = "side string, idx bigint, n bigint, features array<double>"


# Vectors per frame that a task hands back.
OUTPUT_ROWS = 10_000


class _Side:
    """User or item vectors of one block, in flat arrays of numbers sorted by index.

    A vector takes 8 bytes a number and 16 more.
    """

    def __init__(self, name: str, rank: int):
        self.name, self.rank = name, rank
        self.idx, self.n, self.values = array("q"), array("q"), array("d")

    def add(self, idx: np.ndarray, n: np.ndarray, vectors: np.ndarray):
        self.idx.frombytes(idx.astype(np.int64).tobytes())
        self.n.frombytes(n.astype(np.int64).tobytes())
        self.values.frombytes(np.concatenate(vectors).astype(np.float64).tobytes())

    def vectors(self) -> np.ndarray:
        return np.frombuffer(self.values).reshape(-1, self.rank) if self.idx else np.empty((0, self.rank))

    def places(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the distinct indices in ``wanted`` are, and which of these each entry of it is."""
        distinct, which = np.unique(wanted.astype(np.int64), return_inverse=True)
        idx = np.frombuffer(self.idx, np.int64) if self.idx else np.empty(0, np.int64)
        at = np.searchsorted(idx, distinct)
        missing = at == len(idx)
        missing[~missing] = idx[at[~missing]] != distinct[~missing]
        if missing.any():
            raise ValueError(f"a rating refers to {self.name} {distinct[missing][0]}, which has no factor row in its block")
        return at, which

    def finite(self) -> bool:
        return bool(np.isfinite(self.vectors()).all())

    def frames(self, finite: bool):
        for start in range(0, len(self.idx), OUTPUT_ROWS):
            idx = self.idx[start : start + OUTPUT_ROWS]
            numbers = self.values[start * self.rank : (start + len(idx)) * self.rank]
            vectors = np.array(numbers).reshape(len(idx), self.rank)
            yield pd.DataFrame(
                {
                    "side": self.name,
                    "idx": np.array(idx),
                    "n": np.array(self.n[start : start + OUTPUT_ROWS]),
                    "features": list(vectors) if finite else None,
                }
            )


class _Block:
    """Vectors of one block, gathered as they stream in, then updated in place."""

    def __init__(self, block, rank: int, k: int):
        self.block = block
        self.users, self.items = _Side("user", rank), _Side("item", rank)
        self.k = k

    def train(self, user_idx: np.ndarray, item_idx: np.ndarray, ratings: np.ndarray, steps: list[float], reg: float):
        """One gradient step for each rating in turn; ``steps`` are twice the step sizes.

        The vectors that the ratings touch are plain lists meanwhile, which are the fastest to read and
        write for one short vector at a time.
        """
        (users, of_user), (items, of_item) = self.users.places(user_idx), self.items.places(item_idx)
        user_vectors, item_vectors = self.users.vectors(), self.items.vectors()
        ps, qs = user_vectors[users].tolist(), item_vectors[items].tolist()
        user_regs = (reg / np.frombuffer(self.users.n, np.int64)[users]).tolist()
        item_regs = (reg / np.frombuffer(self.items.n, np.int64)[items]).tolist()
        for u, i, rating, c in zip(of_user.tolist(), of_item.tolist(), ratings.tolist(), steps, strict=True):
            p, q, au, ai = ps[u], qs[i], user_regs[u], item_regs[i]
            e = rating - sum(map(mul, p, q))
            ps[u] = [a + c * (e * b - au * a) for a, b in zip(p, q)]
            qs[i] = [b + c * (e * a - ai * b) for a, b in zip(p, q)]
        user_vectors[users], item_vectors[items] = ps, qs
        self.k += len(ratings)

    def output(self):
        """All vectors of the block in frames of bounded size; null vectors if the block diverged."""
        finite = self.users.finite() and self.items.finite()
        yield from self.users.frames(finite)
        yield from self.items.frames(finite)


def sgd_block_pass(
    decay: float, reg: float, tau0: float, n_before: int, rank: int, step: float | None = None,
    passed: dict[int, int] | None = None,
):
    """The pass over pandas frames: streams sorted block rows, yields factors.

    ``step`` takes the place of the shrinking step size ``eps``.  ``passed`` has the ratings of each block
    that came before these in the same iteration.
    """
    passed = passed or {}

    def run(batches):
        cur = None
        for pdf in batches:
            columns = {name: pdf[name].to_numpy() for name in pdf.columns}
            blocks, kinds = columns["block"], columns["kind"]
            ends = np.flatnonzero((blocks[1:] != blocks[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            for rows in np.split(np.arange(len(pdf)), ends) if len(pdf) else []:
                part = slice(rows[0], rows[-1] + 1)
                if cur is None or cur.block != blocks[rows[0]]:
                    if cur is not None:
                        yield from cur.output()
                    cur = _Block(blocks[rows[0]], rank, passed.get(int(blocks[rows[0]]), 0))
                users, items = columns["user_idx"][part], columns["item_idx"][part]
                if kinds[rows[0]] == KIND_RATING:
                    first = tau0 + n_before + cur.k + 1
                    steps = [2.0 * ((first + k) ** (-decay) if step is None else step) for k in range(len(rows))]
                    cur.train(users, items, columns["rating"][part], steps, reg)
                elif kinds[rows[0]] == KIND_USER:
                    cur.users.add(users, columns["n"][part], columns["features"][part])
                else:
                    cur.items.add(items, columns["n"][part], columns["features"][part])
        if cur is not None:
            yield from cur.output()

    return run


def _frame(batch: pa.RecordBatch, rank: int) -> pd.DataFrame:
    """The rows of a batch, with a vector in each that is not a rating."""
    columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names if name != "features"}
    features = np.full(batch.num_rows, None, object)
    numbers = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, rank)
    for row, vector in zip(np.flatnonzero(columns["kind"] != KIND_RATING), numbers, strict=True):
        features[row] = vector
    return pd.DataFrame(columns | {"features": features}, copy=False)


def _over_arrow(run, rank: int):
    """``run`` for ``mapInArrow``, which makes no object for each rating, as ``mapInPandas`` does."""
    schema = pa.schema(
        [("side", pa.string()), ("idx", pa.int64()), ("n", pa.int64()), ("features", pa.list_(pa.float64()))]
    )

    def over_batches(batches):
        for frame in run(_frame(batch, rank) for batch in batches):
            yield pa.RecordBatch.from_pandas(frame, schema, preserve_index=False)

    return over_batches


def consecutive_parts(stratum: DataFrame, parts: int) -> list[tuple[DataFrame, dict[int, int]]]:
    """The ratings in about so many parts of nearly equal size, one after the other by ``seq``.

    Beside each part are the ratings of each block in the parts before it, so a pass that goes on from part to
    part takes the same steps as one over all ratings, and its task sorts a part at a time.
    """
    if parts <= 1:
        return [(stratum, {})]
    shares = [n / parts for n in range(1, parts)]
    ends = sorted(set(stratum.agg(F.percentile_approx("seq", shares, 10_000)).first()[0] or []))
    # ratings without a seq come first in the order of a block
    part = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col("seq"))) if ends else F.lit(0)
    counts = stratum.groupBy(part.alias("part"), "block").count().collect()
    found, passed = [], {}
    for n in range(len(ends) + 1):
        found.append((stratum.where(part == n), dict(passed)))
        for row in counts:
            if row["part"] == n:
                passed[row["block"]] = passed.get(row["block"], 0) + row["count"]
    return found


def update_factors(
    stratum: DataFrame,
    factors: DataFrame,
    user_block: Column,
    item_block: Column,
    partition_key: Column,
    num_partitions: int,
    n_before: int,
    decay: float,
    reg: float,
    rank: int,
    tau0: float = 100.0,
    step: float | None = None,
    passed: dict[int, int] | None = None,
) -> DataFrame:
    """One iteration of blockwise SGD, with a constant step size if ``step`` is given.

    ``stratum`` holds the ratings ``(seq, item_idx, user_idx, rating)`` whose user and item
    share a block; ``factors`` holds every vector ``(side, idx, n, features)``.
    ``user_block`` and ``item_block`` are expressions over ``idx`` giving each vector's
    block.  Every factor row comes back, updated or not.  ``passed`` is that of :func:`sgd_block_pass`.
    """
    fac = factors.select(
        F.when(F.col("side") == "user", user_block).otherwise(item_block).cast("int").alias("block"),
        F.when(F.col("side") == "user", F.lit(KIND_USER)).otherwise(F.lit(KIND_ITEM)).alias("kind"),
        F.col("idx").alias("ord"),
        F.when(F.col("side") == "user", F.col("idx")).alias("user_idx"),
        F.when(F.col("side") == "item", F.col("idx")).alias("item_idx"),
        F.lit(None).cast("double").alias("rating"),
        F.col("n"),
        F.col("features"),
    )
    rat = stratum.select(
        F.col("block").cast("int").alias("block"),
        F.lit(KIND_RATING).alias("kind"),
        F.col("seq").alias("ord"),
        "user_idx",
        "item_idx",
        "rating",
        F.lit(None).cast("bigint").alias("n"),
        # empty and not null: Spark hands a null array to Python more than ten times slower
        F.array().cast("array<double>").alias("features"),
    )
    stream = (
        fac.unionByName(rat)
        .withColumn("_pkey", partition_key)
        .repartition(num_partitions, "_pkey")
        .sortWithinPartitions("block", "kind", "ord", "item_idx", "user_idx", "rating")
        .drop("_pkey")
    )
    one_pass = _over_arrow(sgd_block_pass(decay, reg, tau0, n_before, rank, step, passed), rank)
    return stream.mapInArrow(one_pass, FACTOR_SCHEMA)
