"""The adaptive step size, and diverged runs that are resumed."""

import math

import numpy as np
import pytest

from stratafactor.operators import dictionary as dic
from stratafactor.plans import training as tr
from stratafactor.plans.adaptive import factorize_adaptive, objective, rating_pairs
from stratafactor.plans.training_jobs import train_adaptive

RATINGS = "seq bigint, user_id string, item_id string, rating double"


def _ratings(spark, n=400, users=20, items=12, scale=1.0, seed=1):
    draw = np.random.default_rng(seed)
    rows = [(k, f"u{draw.integers(users)}", f"m{draw.integers(items)}", scale * float(draw.integers(1, 6))) for k in range(n)]
    return rows, spark.createDataFrame(rows, RATINGS)


def _plain_objective(rows, vectors, reg):
    error = sum((r - np.dot(vectors["user", u], vectors["item", i])) ** 2 for _, u, i, r in rows)
    return error + reg * sum(np.dot(v, v) for v in vectors.values())


def test_objective_never_rises_where_ordinary_training_diverges(spark, scratch):
    rows, ratings = _ratings(spark, scale=40.0)
    settings = tr.Settings(iterations=9, blocks=2, rank=3, reg=0.1)
    ids = dic.id_dictionary(ratings, f"{scratch}/ids")
    encoded = dic.encode_ratings(ratings, ids)
    with pytest.raises(tr.TrainingDiverged):
        tr.factorize(encoded, ids, settings, f"{scratch}/plain")
    log = train_adaptive(ratings, settings, f"{scratch}/job").orderBy("iteration").collect()
    assert [r.iteration for r in log] == list(range(10)) and log[0].step is None and log[0].accepted
    assert log[1].step == pytest.approx(101**-0.6)
    for before, now in zip(log, log[1:], strict=False):
        assert math.isfinite(now.objective) and now.objective <= before.objective
        assert now.accepted or now.objective == before.objective
        if before.step:
            assert now.step == pytest.approx(before.step * (1.05 if before.accepted else 0.5))
    assert log[-1].objective < log[0].objective and not all(r.accepted for r in log)
    vectors = {
        (side, r[0]): r.features for side in ("user", "item") for r in spark.read.parquet(f"{scratch}/job/{side}_factors").collect()
    }
    assert log[-1].objective == pytest.approx(_plain_objective(rows, vectors, 0.1), rel=1e-9)


def test_stopped_adaptive_run_goes_on_with_its_step(spark, scratch):
    _, ratings = _ratings(spark, scale=10.0)
    settings = tr.Settings(iterations=5, blocks=2, rank=2, reg=0.1)
    straight = train_adaptive(ratings, settings, f"{scratch}/straight")
    assert train_adaptive(ratings, settings, f"{scratch}/stopped", stop_after=2).count() == 3
    resumed = train_adaptive(ratings, settings, f"{scratch}/stopped")
    assert resumed.orderBy("iteration").collect() == straight.orderBy("iteration").collect()
    for side in ("user", "item"):
        a, b = (sorted(map(str, spark.read.parquet(f"{scratch}/{f}/{side}_factors").collect())) for f in ("straight", "stopped"))
        assert a == b


def test_zero_iterations_keep_the_start_vectors(spark, scratch):
    _, ratings = _ratings(spark, n=5)
    ids = dic.id_dictionary(ratings, f"{scratch}/ids")
    run = factorize_adaptive(dic.encode_ratings(ratings, ids), ids, tr.Settings(iterations=0), f"{scratch}/run")
    assert run.log.count() == 1 and run.factors.count() == ids.n_users + ids.n_items


@pytest.mark.parametrize("iterations", [1, 3])
def test_resumed_diverged_run_is_repeated_with_other_draws(spark, scratch, iterations):
    _, ratings = _ratings(spark)
    settings = tr.Settings(iterations=iterations, blocks=1, rank=3)
    ids = dic.id_dictionary(ratings, f"{scratch}/ids")
    encoded = dic.encode_ratings(ratings, ids)
    # the first seed's start vectors are so large that its run diverges
    start = lambda own: tr.initial_factors(tr.index_table(ids), 3, own.seed).selectExpr(
        "side", "idx", f"transform(features, x -> x * {1e200 if own.seed == settings.seed else 1.0}D) as features"
    )
    train = lambda own, path: tr.factorize(encoded, ids, own, path, start=start(own))
    with pytest.raises(tr.TrainingDiverged):
        train(settings, f"{scratch}/run/attempt=0")
    with pytest.raises(tr.TrainingDiverged):
        train(settings, f"{scratch}/run/attempt=0")
    run, diverged = tr.until_finite(train, settings, f"{scratch}/run", spark)
    assert diverged == 1 and run.factors.where("features is null").count() == 0


def test_objective_weighs_a_pair_by_its_ratings(spark, scratch):
    rows, ratings = _ratings(spark)
    ids = dic.id_dictionary(ratings, f"{scratch}/ids")
    dic.encode_ratings(ratings, ids).write.parquet(f"{scratch}/encoded")
    pairs = rating_pairs(spark.read.parquet(f"{scratch}/encoded"), ids, f"{scratch}/pairs")
    scatter = pairs.table.selectExpr("sum(weight * variance)").first()[0]
    start = tr.initial_factors(tr.index_table(ids), 3, seed=1)
    vectors = {(r.side, r.id): r.features for r in dic.decode_factors(start, ids).collect()}
    assert objective(pairs, scatter, start, 0.1) == pytest.approx(_plain_objective(rows, vectors, 0.1), rel=1e-9)
