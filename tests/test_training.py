"""Blockwise SGD: the update rule, ordering, strata, partition independence and resume."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratafactor.operators import dictionary as dic
from stratafactor.operators import sgd
from stratafactor.plans import training as tr
from stratafactor.plans import training_jobs

ENC_SCHEMA = "seq bigint, item_idx bigint, user_idx bigint, rating double"
FAC_SCHEMA = "side string, idx bigint, features array<double>"


def _dictionary(spark, n_users, n_items):
    rows = [("user", f"u{j}", j) for j in range(n_users)] + [("item", f"i{j}", j) for j in range(n_items)]
    return dic.IdDictionary(spark.createDataFrame(rows, "side string, id string, idx bigint"), n_users, n_items)


def _train(spark, scratch, enc_rows, start_rows, n_users, n_items, settings, **kw):
    enc = spark.createDataFrame(enc_rows, ENC_SCHEMA)
    start = spark.createDataFrame(start_rows, FAC_SCHEMA)
    run = tr.factorize(enc, _dictionary(spark, n_users, n_items), settings, f"{scratch}/run", start=start, **kw)
    return {(r.side, r.idx): r.features for r in run.factors.collect()}, run


ONE_BLOCK = tr.Settings(iterations=1, blocks=1, rank=2, decay=0.6, reg=0.1)


def test_one_step_uses_old_vectors_and_whole_input_counts(spark, scratch):
    # The whole-input counts N_u = 2 and N_i = 4 travel with the factor rows.
    enc = [(0, 0, 0, 5.0)]
    start = [("user", 0, [0.1, 0.2]), ("item", 0, [0.3, 0.4])]
    spark_enc = spark.createDataFrame(enc, ENC_SCHEMA)
    counts = spark.createDataFrame([("user", 0, 2), ("item", 0, 4)], "side string, idx bigint, n bigint")
    init = spark.createDataFrame(start, FAC_SCHEMA).join(counts, ["side", "idx"]).select("side", "idx", "n", "features")
    from stratafactor.operators.sgd import update_factors

    new = update_factors(
        spark_enc.withColumn("block", F.lit(0)), init, F.lit(0), F.lit(0), F.lit(0), 1,
        n_before=0, decay=0.6, reg=0.1, rank=2,
    )
    got = {(r.side, r.idx): r.features for r in new.collect()}
    assert got[("user", 0)] == pytest.approx([0.283393756, 0.444106873], abs=1e-8)
    assert got[("item", 0)] == pytest.approx([0.360399517, 0.521426235], abs=1e-8)


def test_three_steps_in_seq_order(spark, scratch):
    enc = [(1, 0, 0, 5.0), (2, 1, 0, 3.0), (3, 0, 1, 4.0)]
    start = [("user", 0, [0.5]), ("user", 1, [0.25]), ("item", 0, [0.75]), ("item", 1, [1.0])]
    s = tr.Settings(iterations=1, blocks=1, rank=1, decay=0.6, reg=0.1)
    got, run = _train(spark, scratch, enc, start, 2, 2, s)
    assert got[("user", 0)][0] == pytest.approx(1.184057644, abs=1e-8)
    assert got[("user", 1)][0] == pytest.approx(0.727111403, abs=1e-8)
    assert got[("item", 0)][0] == pytest.approx(1.144909518, abs=1e-8)
    assert got[("item", 1)][0] == pytest.approx(1.227873484, abs=1e-8)
    assert run.counts == [(0, 3, 0)]


def _planted(spark):
    """600 ratings of a rank-2 matrix: 30 users x 20 items."""
    rows = []
    for u in range(30):
        a = np.array([1 + (u % 3) / 4, (u % 5) / 4])
        for i in range(20):
            b = np.array([1 + (i % 4) / 4, (i % 7) / 3])
            rows.append((20 * u + i, f"u{u}", f"i{i}", float(a @ b)))
    return spark.createDataFrame(rows, "seq bigint, user_id string, item_id string, rating double")


def test_training_lowers_the_error_on_a_planted_matrix(spark, scratch):
    valid = _planted(spark)
    d = dic.id_dictionary(valid)
    enc = dic.encode_ratings(valid, d)
    s = tr.Settings(iterations=20, blocks=3, rank=2, decay=0.6, reg=0.01)
    curve = tr.loss_curve(enc, d, s, f"{scratch}/curve").orderBy("iteration").collect()
    assert len(curve) == 21
    assert curve[-1].squared_error < 0.5 * curve[0].squared_error
    assert sum(r.ratings_used for r in curve) <= 20 * 600


def test_result_does_not_depend_on_partitioning(spark, scratch):
    valid = _planted(spark)
    d = dic.id_dictionary(valid)
    s = tr.Settings(iterations=3, blocks=3, rank=2)
    a = tr.factorize(dic.encode_ratings(valid, d).repartition(1), d, s, f"{scratch}/a")
    b = tr.factorize(dic.encode_ratings(valid, d).repartition(7), d, s, f"{scratch}/b")
    fa = {(r.side, r.idx): r.features for r in a.factors.collect()}
    fb = {(r.side, r.idx): r.features for r in b.factors.collect()}
    assert fa == fb


def test_resume_matches_an_uninterrupted_run(spark, scratch):
    valid = _planted(spark)
    d = dic.id_dictionary(valid)
    enc = dic.encode_ratings(valid, d)
    s = tr.Settings(iterations=4, blocks=2, rank=2)
    stopped = tr.factorize(enc, d, s, f"{scratch}/r", stop_after=2)
    assert stopped.completed == 2
    resumed = tr.factorize(enc, d, s, f"{scratch}/r")
    straight = tr.factorize(enc, d, s, f"{scratch}/s")
    assert resumed.completed == 4
    fa = {(r.side, r.idx): r.features for r in resumed.factors.collect()}
    fb = {(r.side, r.idx): r.features for r in straight.factors.collect()}
    assert fa == fb


def test_zero_iterations_return_initial_factors(spark, scratch):
    valid = _planted(spark)
    d = dic.id_dictionary(valid)
    s = tr.Settings(iterations=0, blocks=2, rank=3)
    run = tr.factorize(dic.encode_ratings(valid, d), d, s, f"{scratch}/z")
    feats = [r.features for r in run.factors.collect()]
    assert len(feats) == 50 and all(len(f) == 3 and all(0 <= x < 1 for x in f) for f in feats)


def test_strata_share_no_user_or_item_and_one_block_keeps_all(spark):
    valid = _planted(spark)
    d = dic.id_dictionary(valid)
    enc = dic.encode_ratings(valid, d)
    strata = tr.stratum_ratings(enc, 3, tr.random_schedule(4, 7)).join(enc, "seq")
    per = strata.groupBy("iteration", "user_idx").agg(F.countDistinct("block").alias("b"))
    assert per.where("b > 1").count() == 0
    per = strata.groupBy("iteration", "item_idx").agg(F.countDistinct("block").alias("b"))
    assert per.where("b > 1").count() == 0
    one = tr.stratum_counts(enc, 2, tr.random_schedule(1, 7)).orderBy("iteration").collect()
    assert [(r.ratings_used, r.used_before) for r in one] == [(600, 0), (600, 600)]


def test_initial_values_are_seeded_and_in_range(spark):
    idx = spark.range(50).select(F.lit("user").alias("side"), F.col("id").alias("idx"))
    a = {r.idx: r.features for r in tr.initial_factors(idx.repartition(3), 4, 42).collect()}
    b = {r.idx: r.features for r in tr.initial_factors(idx.repartition(1), 4, 42).collect()}
    c = {r.idx: r.features for r in tr.initial_factors(idx, 4, 43).collect()}
    assert a == b and a != c
    assert all(0 <= x < 1 for f in a.values() for x in f)


def test_empty_input_fails(spark, scratch):
    empty = spark.createDataFrame([], ENC_SCHEMA)
    with pytest.raises(ValueError):
        tr.factorize(empty, _dictionary(spark, 0, 0), tr.DEFAULT_SETTINGS, f"{scratch}/e")


def test_diverged_runs_are_repeated_with_other_draws(spark, scratch):
    valid = _planted(spark)
    d = dic.id_dictionary(valid)
    enc = dic.encode_ratings(valid.withColumn("rating", F.col("rating") * 1e6), d)
    with pytest.raises(tr.TrainingDiverged):
        tr.factorize(enc, d, tr.Settings(iterations=4, blocks=1, rank=2), f"{scratch}/d")

    def train(settings, path):
        if settings.seed < 44:
            raise tr.TrainingDiverged("made up for the test")
        return settings.seed

    assert tr.until_finite(train, tr.DEFAULT_SETTINGS, f"{scratch}/u", spark) == (44, 2)
    tried = spark.read.parquet(f"{scratch}/u/attempts").orderBy("attempt").collect()
    assert [(r.seed, r.diverged) for r in tried] == [(42, True), (43, True), (44, False)]
    with pytest.raises(tr.TrainingDiverged):
        tr.until_finite(train, tr.DEFAULT_SETTINGS, f"{scratch}/v", spark, attempts=2)


def test_heldout_error_uses_the_latest_fifth_of_each_user(spark, scratch):
    from stratafactor.plans.training_jobs import heldout_error, split_latest

    rest, latest = split_latest(_planted(spark))
    assert latest.count() == 30 * 4 and rest.count() == 30 * 16
    assert latest.agg(F.min(F.col("seq") % 20)).first()[0] == 16
    mixed = _planted(spark).withColumn("seq", F.col("seq") * 7 % 600)
    row = heldout_error(mixed, tr.Settings(iterations=15, blocks=2, rank=2), scratch).first()
    assert (row.n_train, row.n_heldout, row.n_scored) == (480, 120, 120)
    assert row.squared_error < row.initial_error


def test_a_large_block_comes_back_whole_in_frames_of_bounded_size():
    n = sgd.OUTPUT_ROWS + 5
    rows = [(0, sgd.KIND_USER, u, None, None, 1, [1.0, 0.0]) for u in range(n)]
    rows += [(0, sgd.KIND_ITEM, None, 3, None, 1, [1.0, 1.0]), (0, sgd.KIND_RATING, n - 1, 3, 2.0, None, None)]
    batch = pd.DataFrame(rows, columns=["block", "kind", "user_idx", "item_idx", "rating", "n", "features"])
    frames = list(sgd.sgd_block_pass(0.6, 0.0, 100.0, 0, 2)([batch]))
    assert max(map(len, frames)) == sgd.OUTPUT_ROWS
    users = pd.concat([f for f in frames if f["side"].iloc[0] == "user"])
    assert users["idx"].tolist() == list(range(n))
    step = 2 * 101**-0.6
    assert users["features"].iloc[-1] == pytest.approx([1 + step, step])
    assert all(tuple(v) == (1.0, 0.0) for v in users["features"].iloc[:-1])


def test_settings_are_compared_by_their_first_and_last_error_alone(spark, scratch, monkeypatch):
    rows = [(n, f"u{n % 7}", f"i{n % 5}", float(n % 4 + 1)) for n in range(60)]
    table = spark.createDataFrame(rows, "seq bigint, user_id string, item_id string, rating double")
    table.write.parquet(f"{scratch}/ratings.parquet")
    monkeypatch.setattr(tr, "EXAMPLE_SETTINGS", tr.Settings(iterations=3, blocks=2, rank=3, reg=0.1))
    measured, measure = [], tr.cells_squared_error
    monkeypatch.setattr(tr, "cells_squared_error", lambda cells, vectors: measured.append(vectors) or measure(cells, vectors))
    found = {r.setting: r for r in training_jobs.settings_comparison(spark, scratch).collect()}
    assert len(measured) == 4
    curve = training_jobs.training_loss_curve(spark, scratch).orderBy("iteration").collect()
    assert found["default"].initial_error == pytest.approx(curve[0].squared_error)
    assert found["default"].final_error == pytest.approx(curve[-1].squared_error)


def test_ratings_reach_a_gradient_pass_without_null_vectors(spark, monkeypatch):
    seen = []
    ratings = spark.createDataFrame([(0, 0, 0, 5.0, 0)], f"{ENC_SCHEMA}, block int")
    monkeypatch.setattr(type(ratings), "mapInArrow", lambda stream, *_: seen.append(stream) or stream)
    start = spark.createDataFrame([("user", 0, 1, [0.1]), ("item", 0, 1, [0.3])], "side string, idx bigint, n bigint, features array<double>")
    sgd.update_factors(ratings, start, F.lit(0), F.lit(0), F.lit(0), 1, n_before=0, decay=0.6, reg=0.1, rank=1)
    assert [r.features for r in seen[0].collect()] == [[0.1], [0.3], []]


@pytest.mark.parametrize("blocks", [1, 3])
def test_a_block_that_is_passed_in_parts_ends_with_the_same_vectors(spark, scratch, monkeypatch, blocks):
    valid = _planted(spark).withColumn("seq", F.expr("case when seq > 20 then seq * 7 % 601 end"))
    d = dic.id_dictionary(_planted(spark), f"{scratch}/ids")
    enc = dic.encode_ratings(valid, d)
    found, sizes, update = [], [], tr.update_factors
    monkeypatch.setattr(tr, "update_factors", lambda part, *a, **kw: sizes.append(part.count()) or update(part, *a, **kw))
    for rows in (8_000_000, 50):
        monkeypatch.setattr(tr, "SORTED_RATINGS", rows)
        run = tr.factorize(enc, d, tr.Settings(iterations=1, blocks=blocks, rank=2), f"{scratch}/{rows}")
        found.append(sorted((r.side, r.idx, r.features) for r in run.factors.collect()))
    assert found[0] == found[1]
    assert len(sizes) > 2 and sum(sizes[1:]) == sizes[0] and max(sizes[1:]) < sizes[0]
