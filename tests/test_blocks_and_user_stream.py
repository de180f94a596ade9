"""Blocks of equal load, and user vectors kept current by a stream."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratafactor.operators import dictionary as dic
from stratafactor.operators.blocks import balanced_blocks, block_dictionary
from stratafactor.plans import training as tr
from stratafactor.plans.training_jobs import train_and_decode
from stratafactor.streaming import ingest

RATINGS = "seq bigint, user_id string, item_id string, rating double"


def _skewed(n=3000, seed=2):
    draw = np.random.default_rng(seed)
    return [(k, f"u{int(draw.zipf(1.3)) % 500}", f"m{int(draw.zipf(1.5)) % 90}", float(draw.integers(1, 6))) for k in range(n)]


@pytest.mark.parametrize("heavy_ids", [8, 40, 10_000])
def test_no_block_is_above_its_bound(spark, heavy_ids):
    counts = dic.rating_counts(spark.createDataFrame(_skewed(), RATINGS))
    rows = balanced_blocks(counts, 7, heavy_ids).collect()
    assert sorted((r.side, r.id, r.n_ratings) for r in rows) == sorted(map(tuple, counts.collect()))
    for side in ("user", "item"):
        own = [r for r in rows if r.side == side]
        order = sorted((r.n_ratings for r in own), reverse=True)
        loads = [sum(r.n_ratings for r in own if r.block == b) for b in range(7)]
        assert sum(loads) == 3000 and max(loads) <= max(order[0], 3000 / 7 + order[7])


def test_rotation_uses_every_rating_once(spark, scratch):
    valid = spark.createDataFrame(_skewed(500), RATINGS)
    assigned = balanced_blocks(dic.rating_counts(valid), 4)
    ids = block_dictionary(assigned, 4, f"{scratch}/ids")
    numbers = ids.table.join(assigned, ["side", "id"]).collect()
    assert all(r.idx % 4 == r.block for r in numbers) and len({(r.side, r.idx) for r in numbers}) == len(numbers)
    assert (ids.n_users, ids.n_items) == tuple(sum(r.side == s for r in numbers) for s in ("user", "item"))
    block = {(r.side, r.id): r.block for r in numbers}
    encoded = dic.encode_ratings(valid, ids)
    used = tr.stratum_ratings(encoded, 4, tr.rotating_schedule(4, shift=-1)).join(valid, "seq").collect()
    assert sorted(r.seq for r in used) == list(range(500))
    assert all((block["user", r.user_id] + r.iteration) % 4 == block["item", r.item_id] for r in used)


def test_training_on_equal_blocks(spark, scratch):
    valid = spark.createDataFrame(_skewed(400), RATINGS)
    keyed, run, ids = train_and_decode(valid, tr.Settings(iterations=3, blocks=3, rank=2), scratch, equal_load=True)
    assert sum(c[1] for c in run.counts) == 400 and keyed.count() == ids.n_users + ids.n_items
    start = spark.read.parquet(f"{run.folder}/init")
    encoded = dic.encode_ratings(valid, ids)
    assert tr.final_error(encoded, ids, run.factors) < tr.final_error(encoded, ids, start)


def test_streamed_user_vectors_survive_a_restart(spark, scratch):
    draw = np.random.default_rng(3)
    noon = dt.datetime(2024, 1, 1, 12)
    items = {f"m{j}": draw.normal(size=3).tolist() for j in range(8)}
    rows = [
        (k, f"u{draw.integers(6)}", f"m{draw.integers(10)}", float(draw.integers(1, 6)), None, noon + dt.timedelta(hours=k), "web")
        for k in range(90)
    ]
    rows += [(90, "u1", "m1", None, None, noon, "web"), (91, "u1", "m1", float("nan"), None, noon, "web")]
    vectors = spark.createDataFrame([*items.items(), ("m8", None)], "item_id string, features array<double>")
    parts = [rows[:40], rows[30:70], rows[60:] + rows[:5]]  # copies arrive again, also much later
    for n, part in enumerate(parts):
        spark.createDataFrame(part, ingest.RATING_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        if n != 1:  # the second part waits for the third, so both come in one run
            feed = ingest.rating_feed(spark, f"{scratch}/feed", max_files_per_trigger=1)
            ingest.user_vectors(feed, vectors, f"{scratch}/out", f"{scratch}/checkpoint")
    found = {r.user_id: r for r in ingest.current_user_vectors(spark, f"{scratch}/out").collect()}
    for user in {r[1] for r in rows[:90]}:
        own = [r for r in rows[:90] if r[1] == user and r[2] in items]
        Q, y = np.array([items[r[2]] for r in own]), np.array([r[3] for r in own])
        assert (found[user].n_ratings, found[user].last_loaded_at) == (len(own), max(r[5] for r in own))
        assert found[user].features == pytest.approx(np.linalg.solve(Q.T @ Q + 0.01 * np.eye(3), Q.T @ y))
    assert spark.read.parquet(f"{scratch}/out").select(F.countDistinct("batch")).first()[0] == 3


def test_stream_sends_vectors_and_no_sums_of_products(spark, scratch, capsys):
    noon = dt.datetime(2024, 1, 1, 12)
    rows = [(k, f"u{k % 3}", f"m{k % 2}", 4.0, None, noon, "web") for k in range(12)]
    spark.createDataFrame(rows, ingest.RATING_FEED_SCHEMA).write.parquet(f"{scratch}/feed")
    vectors = spark.createDataFrame([("m0", [1.0, 0.5]), ("m1", [0.5, 2.0])], "item_id string, features array<double>")
    query = ingest.user_vectors(ingest.rating_feed(spark, f"{scratch}/feed"), vectors, f"{scratch}/out", f"{scratch}/checkpoint")
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out.splitlines()
    sent = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(user_id" in line]
    assert len(sent) == 1 and "Aggregate" not in sent[0]
