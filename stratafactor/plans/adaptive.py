"""Training with a step size that follows the error.

The step is constant within an iteration.  An iteration that raises the training objective, or leaves
vectors that are not finite, is rejected: the vectors from before it stay, and the next step is half as
large.  After any other iteration the step grows a little.  So no run diverges, whatever its random draws,
and the decay of the step needs no tuning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafactor.functions.vectors import squared_norm
from stratafactor.operators.dictionary import IdDictionary
from stratafactor.operators.tiles import TiledPairs, squared_error, tiled_pairs
from stratafactor.plans import training as tr
from stratafactor.session import path_exists, write_and_read

SHRINK, GROW = 0.5, 1.05

LOG_SCHEMA = "iteration int, step double, accepted boolean, objective double, next_step double, vectors string"


def rating_pairs(encoded: DataFrame, dictionary: IdDictionary, path: str) -> TiledPairs:
    """Ratings of each user and item: their number ``weight``, mean ``value`` and ``variance``; kept in ``path``."""
    summed = [F.count("*").alias("weight"), F.avg("rating").alias("value"), F.var_pop("rating").alias("variance")]
    return tiled_pairs(encoded, dictionary.n_users, dictionary.n_items, summed, path)


def objective(pairs: TiledPairs, scatter: float, factors: DataFrame, reg: float) -> float:
    """Squared error over all ratings plus ``reg`` times the squares of all vector entries.

    ``scatter`` is the part of the error that no model can lower, since ratings of one pair differ.  Infinite if
    any vector is missing or the sum is not finite.
    """
    missing, norms = factors.agg(F.count_if(F.col("features").isNull()), F.sum(squared_norm("features"))).first()
    if missing:
        return math.inf
    value = squared_error(pairs, factors) + scatter + reg * (norms or 0.0)
    return value if math.isfinite(value) else math.inf


@dataclass
class AdaptiveRun:
    """Vectors ``(side, idx, n, features)`` that are kept, and the log of all iterations."""

    factors: DataFrame
    log: DataFrame


def factorize_adaptive(
    encoded: DataFrame,
    dictionary: IdDictionary,
    settings: tr.Settings,
    folder: str,
    first_step: float | None = None,
    start: DataFrame | None = None,
    schedule: tr.Schedule | None = None,
    stop_after: int | None = None,
) -> AdaptiveRun:
    """Train as :func:`training.factorize` does, but with an adaptive step size.

    The first step is ``first_step``, by default that of the first rating of an ordinary run.  Rejected
    iterations count among ``settings.iterations``.  The log has a row per iteration, from 0 for the start
    vectors: ``iteration``, ``step``, ``accepted`` and the ``objective`` of the vectors kept.  It never rises.

    ``folder`` holds the vectors of every iteration and the log, so a later call with the same folder
    goes on after the last completed iteration, with its step size.  ``stop_after`` ends the call early.
    """
    spark = encoded.sparkSession
    schedule = schedule or tr.random_schedule(settings.blocks, settings.seed)
    enc, factors = tr.start_run(encoded, dictionary, settings, folder, start)
    pairs = rating_pairs(enc, dictionary, f"{folder}/pairs")
    scatter = pairs.table.agg(F.sum(F.col("weight") * F.col("variance"))).first()[0]
    keys = tr.block_partition_keys(spark, settings.blocks)
    log = []
    while path_exists(spark, f"{folder}/log={len(log):05d}/_SUCCESS"):
        log.append(tuple(spark.read.parquet(f"{folder}/log={len(log):05d}").first()))
    if log:
        factors = spark.read.parquet(f"{folder}/{log[-1][-1]}")
    else:
        step = first_step or (settings.tau0 + 1) ** -settings.decay
        log.append(_logged(spark, folder, (0, None, True, objective(pairs, scatter, factors, settings.reg), step, "init")))
    last = settings.iterations if stop_after is None else min(settings.iterations, stop_after)
    for t in range(len(log), last + 1):
        _, _, _, best, step, vectors = log[-1]
        tried = f"vectors={t:05d}"
        new = tr.next_factors(enc, factors, settings, schedule, t - 1, 0, keys, step=step)
        new = write_and_read(new, f"{folder}/{tried}")
        found = objective(pairs, scatter, new, settings.reg)
        if accepted := math.isfinite(found) and found <= best:
            factors, best, vectors = new, found, tried
        log.append(_logged(spark, folder, (t, step, accepted, best, step * (GROW if accepted else SHRINK), vectors)))
    return AdaptiveRun(factors, spark.createDataFrame(log, LOG_SCHEMA).drop("next_step", "vectors"))


def _logged(spark, folder: str, row: tuple) -> tuple:
    """Store the log row that completes an iteration."""
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/log={row[0]:05d}")
    return row
