"""Errors measured on pairs that stay in their tiles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratafactor.operators import dictionary as dic
from stratafactor.operators import tiles
from stratafactor.plans import training as tr
from stratafactor.plans.training_jobs import training_curve_of
from stratafactor.session import path_exists

ENCODED = "seq bigint, item_idx bigint, user_idx bigint, rating double"


def test_only_vectors_move_when_an_error_is_measured(spark, scratch, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 50)
    monkeypatch.setattr(tiles, "SLICE", 7)
    draw = np.random.default_rng(5)
    rows = [(k, int(draw.integers(20)), int(draw.integers(30)), float(draw.integers(-2, 6))) for k in range(400)]
    spark.createDataFrame(rows, ENCODED).write.parquet(f"{scratch}/encoded")
    ids = dic.IdDictionary(None, 30, 20)
    cells = tr.observed_cells(spark.read.parquet(f"{scratch}/encoded"), ids, f"{scratch}/cells")
    assert cells.grid.users > 1 and cells.grid.items > 1
    p, q = draw.random((30, 3)), draw.random((20, 3))
    vectors = [("user", n, v.tolist()) for n, v in enumerate(p)] + [("item", n, v.tolist()) for n, v in enumerate(q)]
    factors = spark.createDataFrame(vectors, "side string, idx bigint, features array<double>")
    sums = {}
    for _, i, u, rating in rows:
        sums[u, i] = sums.get((u, i), 0.0) + rating
    plain = sum((value - p[u] @ q[i]) ** 2 for (u, i), value in sums.items() if value)
    assert tr.cells_squared_error(cells, factors) == pytest.approx(plain, rel=1e-12)

    measured = tiles.tile_errors(cells, factors)
    plan = measured._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SelectedBucketsCount" in plan

    # a later run finds the same tiles
    again = tr.observed_cells(spark.read.parquet(f"{scratch}/encoded"), ids, f"{scratch}/cells")
    assert tr.cells_squared_error(again, factors) == pytest.approx(plain, rel=1e-12)
    assert again.table.agg(F.count("*")).first()[0] == sum(1 for v in sums.values() if v)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("tiles_")]


def test_a_training_curve_stores_its_ratings_once_for_all_attempts(spark, scratch):
    # repeated seqs are samples of their own here
    rows = [(k % 30, f"u{k % 7}", f"m{k % 5}", float(k % 5 + 1)) for k in range(60)]
    ratings = spark.createDataFrame(rows, "seq bigint, user_id string, item_id string, rating double")
    curve = training_curve_of(spark, ratings, scratch, dedupe=False).collect()
    assert len(curve) == tr.DEFAULT_SETTINGS.iterations + 1
    assert spark.read.parquet(f"{scratch}/encoded").count() == 60
    assert not path_exists(spark, f"{scratch}/run/attempt=0/encoded")
