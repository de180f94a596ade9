"""Training plans: initial factors, strata, the iteration loop with checkpoints, and loss curves.

``factorize`` is the training job.  Its state lives in a run folder on shared storage: the
encoded ratings, the per-index rating counts, the initial factors and the factors after each
completed iteration.  A stopped run restarted with the same folder continues after the last
completed iteration and ends with the same factors as an uninterrupted run, because every
random draw is a seeded hash of its inputs and the order inside a block is the ``seq`` order.

An *iteration* uses one stratum: users and items are each put into one of B buckets by a
fresh draw, and the ratings whose user and item share a bucket are trained.  A rating is
therefore used in an iteration with probability about 1/B, and T iterations are not T epochs.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratafactor.functions.hashing import block_of, init_value
from stratafactor.functions.vectors import dot
from stratafactor.operators.dictionary import IdDictionary
from stratafactor.operators.sgd import consecutive_parts, update_factors
from stratafactor.operators.tiles import TiledPairs, block_partition_keys, squared_error, tiled_pairs
from stratafactor.session import list_folders, new_work_folder, path_exists, stored, write_and_read


class TrainingDiverged(ArithmeticError):
    """Vectors stopped being finite, which happens with some random draws and large steps."""


@dataclass(frozen=True)
class Settings:
    """The five training settings, the step offset and the seed."""

    iterations: int = 5
    blocks: int = 5
    rank: int = 5
    decay: float = 0.6
    reg: float = 0.01
    tau0: float = 100.0
    seed: int = 42

    def __post_init__(self):
        if self.iterations < 0 or self.blocks < 1 or self.rank < 1:
            raise ValueError(f"invalid training settings: {self}")


DEFAULT_SETTINGS = Settings()
EXAMPLE_SETTINGS = Settings(iterations=30, blocks=20, rank=10, decay=0.6, reg=0.1)

# Ratings of a block that its task sorts at a time, on average over the blocks.
SORTED_RATINGS = 8_000_000

# A block schedule maps (side, idx column, iteration as int or column) to a block column.
Schedule = Callable[[str, Column, int], Column]


def random_schedule(blocks: int, seed: int) -> Schedule:
    """Fresh seeded buckets for each iteration and side."""
    return lambda side, idx, t: block_of(side, idx, blocks, seed, t)


def rotating_schedule(blocks: int, shift: int = 1) -> Schedule:
    """Deterministic rotation: user j in block j mod B, item i in block (i + shift t) mod B.

    After B iterations every (user bucket, item bucket) pair has been visited once, the
    stratum sequence of the original stratified SGD formulation.
    """

    def sched(side, idx, t):
        if side == "user":
            return F.pmod(idx, F.lit(blocks)).cast("int")
        return F.pmod(idx + F.lit(shift * t), F.lit(blocks)).cast("int")

    return sched


def index_table(dictionary: IdDictionary) -> DataFrame:
    return dictionary.table.select("side", "idx")


def initial_factors(indices: DataFrame, rank: int, seed: int) -> DataFrame:
    """``(side, idx, features)``: F values uniform on [0, 1) per index, by seeded hash."""
    comps = F.sequence(F.lit(0), F.lit(rank - 1))
    feats = F.transform(comps, lambda f: init_value(F.col("side"), F.col("idx"), seed, f))
    return indices.select("side", "idx", feats.alias("features"))


def block_assignment(indices: DataFrame, iterations: int, schedule: Schedule) -> DataFrame:
    """``(iteration, side, idx, block)`` for every iteration, side and index."""
    parts = []
    for t in range(iterations):
        blk = F.when(F.col("side") == "user", schedule("user", F.col("idx"), t)).otherwise(
            schedule("item", F.col("idx"), t)
        )
        parts.append(
            indices.select(F.lit(t).alias("iteration"), "side", "idx", blk.cast("int").alias("block"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _iterations_exploded(encoded: DataFrame, iterations: int, schedule: Schedule) -> DataFrame:
    """One row per (iteration, rating) whose user and item share the iteration's block.

    The block of each side is a pure expression of the index, so no join is needed; the
    explode is pipelined with the filter and never materialized.
    """
    t = F.col("iteration")
    exploded = encoded.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(iterations - 1))).alias("iteration")
    )
    ub = schedule("user", F.col("user_idx"), t)
    ib = schedule("item", F.col("item_idx"), t)
    return exploded.withColumn("_ub", ub).withColumn("_ib", ib).where(F.col("_ub") == F.col("_ib"))


def stratum_ratings(encoded: DataFrame, iterations: int, schedule: Schedule) -> DataFrame:
    """``(iteration, seq, block)`` for the ratings used in each iteration."""
    if iterations == 0:
        return encoded.select(
            F.lit(0).alias("iteration"), "seq", F.lit(0).alias("block")
        ).where(F.lit(False))
    return _iterations_exploded(encoded, iterations, schedule).select(
        F.col("iteration").cast("int").alias("iteration"), "seq", F.col("_ub").alias("block")
    )


def stratum_counts(encoded: DataFrame, iterations: int, schedule: Schedule) -> DataFrame:
    """``(iteration, ratings_used, used_before)``; empty strata count 0.

    ``used_before`` is the running total over earlier iterations, the ``n`` of the step size.
    The running sum runs over only T rows.
    """
    shared = [schedule("user", F.col("user_idx"), t) == schedule("item", F.col("item_idx"), t) for t in range(iterations)]
    used = F.array(*[F.count_if(both) for both in shared]).cast("array<bigint>").alias("used")
    before = Window.orderBy("iteration").rowsBetween(Window.unboundedPreceding, -1)
    return (
        encoded.agg(used)
        .select(F.posexplode("used").alias("iteration", "ratings_used"))
        .withColumn("used_before", F.coalesce(F.sum("ratings_used").over(before), F.lit(0)))
    )


def index_counts(encoded: DataFrame) -> DataFrame:
    """``(side, idx, n)``: ratings per user index and per item index over the whole input."""
    u = encoded.groupBy(F.col("user_idx").alias("idx")).agg(F.count(F.lit(1)).alias("n"))
    i = encoded.groupBy(F.col("item_idx").alias("idx")).agg(F.count(F.lit(1)).alias("n"))
    return u.select(F.lit("user").alias("side"), "idx", "n").unionByName(
        i.select(F.lit("item").alias("side"), "idx", "n")
    )


def observed_cells(encoded: DataFrame, dictionary: IdDictionary, path: str) -> TiledPairs:
    """Observed cells of the stored ratings ``encoded``: ratings summed by pair, zero sums left out; kept in ``path``."""
    summed = [F.sum("rating").alias("value"), F.lit(1).alias("weight")]
    return tiled_pairs(encoded, dictionary.n_users, dictionary.n_items, summed, path, where="value != 0")


def with_predictions(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """``cells(user_idx, item_idx, ...)`` with their ``prediction`` by ``factors``."""
    u = factors.where(F.col("side") == "user").select(F.col("idx").alias("user_idx"), F.col("features").alias("_p"))
    i = factors.where(F.col("side") == "item").select(F.col("idx").alias("item_idx"), F.col("features").alias("_q"))
    joined = cells.join(i, "item_idx").join(u, "user_idx")
    return joined.withColumn("prediction", dot("_p", "_q")).drop("_p", "_q")


def cells_squared_error(cells: TiledPairs, factors: DataFrame) -> float:
    """Squared error of ``factors`` on observed cells."""
    return squared_error(cells, factors)


@dataclass
class TrainingRun:
    """Result of :func:`factorize`: final factors by index and what each iteration did."""

    factors: DataFrame  # side, idx, n, features
    counts: list  # (iteration, ratings_used, used_before)
    completed: int  # iterations completed so far
    folder: str


def _iter_name(t: int) -> str:
    return f"iter={t:05d}"


def _completed_iterations(spark, folder: str) -> list[int]:
    done = []
    for name in list_folders(spark, folder):
        if name.startswith("iter=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def _require_finite(factors: DataFrame, t: int, settings: Settings) -> DataFrame:
    """``factors`` after iteration ``t``, unless a block diverged, which leaves null vectors."""
    if not factors.where(F.col("features").isNull()).isEmpty():
        raise TrainingDiverged(f"iteration {t + 1} of {settings} left vectors that are not finite")
    return factors


def _check_settings(spark, folder: str, settings: Settings) -> None:
    path = f"{folder}/settings"
    want = {k: float(v) for k, v in asdict(settings).items()}
    if path_exists(spark, f"{path}/_SUCCESS"):
        have = spark.read.parquet(path).first().asDict()
        if {k: float(v) for k, v in have.items()} != want:
            raise ValueError(
                f"run folder {folder} holds a run with settings {have}, not {want}"
            )
    else:
        spark.createDataFrame([want]).coalesce(1).write.mode("overwrite").parquet(path)


def with_rating_counts(start: DataFrame, encoded: DataFrame) -> DataFrame:
    """Start vectors ``(side, idx, features)`` with ``n``, the ratings of each index."""
    counted = start.select("side", "idx", "features").join(index_counts(encoded), ["side", "idx"], "left")
    return counted.select("side", "idx", F.coalesce("n", F.lit(0)).alias("n"), "features")


def next_factors(
    encoded: DataFrame, factors: DataFrame, settings: Settings, schedule: Schedule, t: int, n_before: int, keys: list[int],
    step: float | None = None, used: int = 0,
) -> DataFrame:
    """Factors after iteration ``t``; ``keys`` gives every block its own task.

    With ``step`` all updates of the iteration use that step size.  ``used`` is the number of ratings in the
    iteration; if they are many, each block takes them in parts, with the same result.
    """
    ub = schedule("user", F.col("user_idx"), t)
    ib = schedule("item", F.col("item_idx"), t)
    key_array = F.array(*[F.lit(k).cast("bigint") for k in keys])
    stratum = encoded.where(ub == ib).withColumn("block", ub)
    for part, passed in consecutive_parts(stratum, -(-used // (settings.blocks * SORTED_RATINGS))):
        factors = update_factors(
            part,
            factors,
            user_block=schedule("user", F.col("idx"), t),
            item_block=schedule("item", F.col("idx"), t),
            partition_key=F.element_at(key_array, F.col("block") + 1),
            num_partitions=settings.blocks,
            n_before=n_before,
            decay=settings.decay,
            reg=settings.reg,
            rank=settings.rank,
            tau0=settings.tau0,
            step=step,
            passed=passed,
        )
    return factors


def start_run(
    encoded: DataFrame, dictionary: IdDictionary, settings: Settings, folder: str, start: DataFrame | None = None,
    copy: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Ratings and start vectors of the run in ``folder``, stored there when it begins.

    Without ``copy`` the ratings are read from where they are, which must be a table that stays.
    """
    if dictionary.n_users == 0 or dictionary.n_items == 0:
        raise ValueError("training: no valid ratings in the input")
    _check_settings(encoded.sparkSession, folder, settings)
    enc = encoded.select("seq", "item_idx", "user_idx", "rating")
    enc = stored(enc, f"{folder}/encoded") if copy else enc
    if start is None:
        start = initial_factors(index_table(dictionary), settings.rank, settings.seed)
    return enc, stored(with_rating_counts(start, enc), f"{folder}/init")


def factorize(
    encoded: DataFrame,
    dictionary: IdDictionary,
    settings: Settings,
    folder: str,
    start: DataFrame | None = None,
    schedule: Schedule | None = None,
    stop_after: int | None = None,
    on_iteration: Callable[[int, DataFrame], None] | None = None,
    copy: bool = True,
) -> TrainingRun:
    """Train user and item factors by blockwise SGD, persisting each iteration in ``folder``.

    ``encoded``: ``(seq, item_idx, user_idx, rating)``.  ``start``: optional initial factors
    ``(side, idx, features)``; by default uniform on [0, 1) from the seed.  ``schedule``: the
    block draw, random per iteration by default.  ``stop_after`` ends the call after that many
    completed iterations (a later call with the same folder resumes).  Zero iterations return
    the initial factors.  ``copy`` is that of :func:`start_run`.  Empty input fails, and so does a run whose vectors stop being finite, also
    when it is resumed.
    """
    spark = encoded.sparkSession
    schedule = schedule or random_schedule(settings.blocks, settings.seed)
    enc, factors = start_run(encoded, dictionary, settings, folder, start, copy)

    counts = [
        (r["iteration"], r["ratings_used"], r["used_before"])
        for r in stratum_counts(enc, settings.iterations, schedule).orderBy("iteration").collect()
    ]

    done = [t for t in _completed_iterations(spark, folder) if t < settings.iterations]
    first = 0
    if done:
        last = done[-1]
        if done != list(range(last + 1)):
            raise ValueError(f"run folder {folder} has gaps in its iterations: {done}")
        factors = _require_finite(spark.read.parquet(f"{folder}/{_iter_name(last)}"), last, settings)
        first = last + 1

    keys = block_partition_keys(spark, settings.blocks)
    completed = first
    for t in range(first, settings.iterations):
        if stop_after is not None and completed >= stop_after:
            break
        new = next_factors(enc, factors, settings, schedule, t, counts[t][2], keys, used=counts[t][1])
        factors = _require_finite(write_and_read(new, f"{folder}/{_iter_name(t)}"), t, settings)
        completed = t + 1
        if on_iteration is not None:
            on_iteration(t + 1, factors)
    return TrainingRun(factors, counts, completed, folder)


def until_finite(train: Callable[[Settings, str], object], settings: Settings, folder: str, spark: SparkSession, attempts: int = 12):
    """First result of ``train(settings, run folder)`` that stays finite, and the runs before it.

    A run that diverges is repeated on the same ratings with the next seed, so the result is
    picked by its outcome.  ``{folder}/attempts`` records the seed of every attempt and whether it
    diverged.  Fails after ``attempts`` runs.
    """
    tried = []
    for attempt in range(attempts):
        own = replace(settings, seed=settings.seed + attempt)
        try:
            result = train(own, f"{folder}/attempt={attempt}")
        except TrainingDiverged:
            result = None
        tried.append((attempt, own.seed, result is None))
        spark.createDataFrame(tried, "attempt int, seed long, diverged boolean").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{folder}/attempts")
        if result is not None:
            return result, attempt
    raise TrainingDiverged(f"none of {attempts} runs with {settings} stayed finite")


def loss_curve(
    encoded: DataFrame,
    dictionary: IdDictionary,
    settings: Settings,
    folder: str,
    schedule: Schedule | None = None,
    cells: TiledPairs | None = None,
) -> DataFrame:
    """Train and report ``(iteration, ratings_used, squared_error)`` for iterations 0..T.

    Iteration 0 is the untrained model.  The error is over observed cells (distinct pairs,
    ratings summed, zero sums left out), without mean, root or penalty.  Where ``cells`` holds
    those of ``encoded`` already, ``encoded`` must be a table that stays, and neither is stored again.
    """
    spark = encoded.sparkSession
    if copy := cells is None:
        encoded = stored(encoded.select("seq", "item_idx", "user_idx", "rating"), f"{folder}/encoded")
        cells = observed_cells(encoded, dictionary, f"{folder}/cells")
    errors = {}

    def record(t, factors):
        errors[t] = cells_squared_error(cells, factors)

    run = factorize(encoded, dictionary, settings, folder, schedule=schedule, on_iteration=record, copy=copy)
    record(0, spark.read.parquet(f"{folder}/init"))
    for t in range(1, run.completed + 1):
        if t not in errors:
            record(t, spark.read.parquet(f"{folder}/{_iter_name(t - 1)}"))
    used = {c[0] + 1: c[1] for c in run.counts}
    rows = [(t, int(used.get(t, 0)), errors[t]) for t in range(run.completed + 1)]
    return spark.createDataFrame(rows, "iteration int, ratings_used bigint, squared_error double")


def final_error(encoded: DataFrame, dictionary: IdDictionary, factors: DataFrame) -> float:
    """Squared error of ``factors`` on the observed cells of ``encoded``."""
    cells = observed_cells(encoded, dictionary, new_work_folder(encoded.sparkSession, "cells"))
    return cells_squared_error(cells, factors)
