"""Rating groups, competing settings, intervals for errors, and model releases."""

import datetime as dt
import math

import numpy as np
import pytest
from stratafactor.plans.groups import group_ratings

RATINGS = "seq bigint, user_id string, item_id string, rating double"


def _rows(n, users=30, items=15, seed=1, scale=1.0):
    draw = np.random.default_rng(seed)
    taste = draw.normal(size=users)
    return [
        (k, f"u{u}", f"m{i}", scale * float(np.clip(round(3 + taste[u] * (i % 3 - 1) + 0.3 * draw.normal()), 1, 5)))
        for k, (u, i) in enumerate(zip(draw.integers(users, size=n), draw.integers(items, size=n), strict=True))
    ]


def test_planted_groups_are_found(spark, scratch):
    draw = np.random.default_rng(6)
    users, items = draw.integers(5, size=120), draw.integers(5, size=60)
    means = draw.permutation(np.linspace(1, 5, 25)).reshape(5, 5)
    rows = [
        (k, f"u{u}", f"m{i}", float(np.clip(means[users[u], items[i]] + 0.4 * draw.normal(), 1, 5)))
        for k, (u, i) in enumerate(zip(draw.integers(120, size=6000), draw.integers(60, size=6000), strict=True))
    ]
    found = group_ratings(spark.createDataFrame(rows, RATINGS), scratch).collect()
    for side, planted in (("user", users), ("item", items)):
        own = [(planted[int(r.id[1:])], r.group_no) for r in found if r.side == side]
        best = {g: max(range(5), key=lambda p: sum(x == (p, g) for x in own)) for g in range(5)}
        assert len(set(best.values())) == 5 and np.mean([best[g] == p for p, g in own]) >= 0.95
    assert sum(r.n_ratings for r in found) == 12_000
    assert sum(r.n_ratings for r in spark.read.parquet(f"{scratch}/pairs").collect()) == 6000


def test_groups_of_noise_fit_and_are_not_empty(spark, scratch):
    draw = np.random.default_rng(2)
    rows = [(k, f"u{draw.integers(80)}", f"m{draw.integers(6)}", float(draw.integers(1, 6))) for k in range(600)]
    found = group_ratings(spark.createDataFrame(rows, RATINGS), scratch).collect()
    group = {(r.side, r.id): r.group_no for r in found}
    assert {g for (s, _), g in group.items() if s == "item"} == {g for (s, _), g in group.items() if s == "user"} == set(range(5))
    pairs = {}
    for _, u, i, r in rows:
        pairs.setdefault((group["user", u], group["item", i]), []).append(r)
    mean = {k: np.mean(v) for k, v in pairs.items()}
    loss = lambda u, g: sum((r - mean.get((g, group["item", i]), 3.0)) ** 2 for _, v, i, r in rows if v == u)
    users = {r[1] for r in rows}
    best = [loss(u, group["user", u]) <= min(loss(u, g) for g in range(5)) + 1e-6 for u in users]
    assert np.mean(best) >= 0.98


@pytest.mark.parametrize("rows", [[(1, "u", "m", 3.0)], [(1, "u", "m", 3.0), (2, "u", "n", 4.0), (3, "u", "n", 4.0)]])
def test_groups_of_very_few_ratings(spark, scratch, rows):
    found = group_ratings(spark.createDataFrame(rows, RATINGS), scratch).collect()
    assert len(found) == 1 + len({r[2] for r in rows})
