"""Jobs that start from text files, resumed jobs, refreshed user vectors and block timing."""

import datetime as dt

import numpy as np
import pytest
from stratafactor.operators.refresh import refresh_user_vectors
from stratafactor.plans import svd_jobs, training_jobs
from stratafactor.plans.training import Settings

RATING_SCHEMA = "seq bigint, user_id string, item_id string, rating double"


def test_training_from_text_files(spark, scratch):
    # Made-up lines: 40 good ones in two files, one header, one blank and one bad rating.
    good = [f"u{k % 7},m{k % 5},{k % 5 + 1}" for k in range(40)]
    with open(f"{scratch}/a.csv", "w") as fh:
        fh.write("\n".join(["user,movie,rating", *good[:25]]) + "\n")
    with open(f"{scratch}/b.csv", "w") as fh:
        fh.write("\n".join(["", *good[25:], "u1,m1,four"]) + "\n")
    row = training_jobs.train_from_files(spark, f"{scratch}/*.csv", 3, 2, 4, 0.6, 0.01, f"{scratch}/run").first()
    assert (row.n_ratings, row.n_rejected, row.n_users, row.n_items) == (40, 3, 7, 5)
    assert row.final_error < row.initial_error and row.seconds > 0
    bad = {(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/run/quarantine").collect()}
    assert bad == {("a.csv", 1, "bad_rating"), ("b.csv", 1, "blank"), ("b.csv", 17, "bad_rating")}
    assert spark.read.text(f"{scratch}/run/item_factors_text").count() == 5
    assert spark.read.text(f"{scratch}/run/user_factors_text").count() == 7


def test_svd_error_from_text_file(spark, scratch):
    rng = np.random.default_rng(5)
    matrix = np.zeros((9, 6))
    lines = []
    for _ in range(60):
        i, j, v = int(rng.integers(9)), int(rng.integers(6)), int(rng.integers(1, 6))
        matrix[i, j] += v
        lines.append(f"{i + 1}, {j + 1},{v}\r" if v == 5 else f"{i + 1},{j + 1},{v},2005-01-01")
    bad = ["", "3", "3,4", "0,1,3", "12.0,1,3", "u12,1,3", "2,2,NaN", "2,2,", "2,2,1e3"]
    with open(f"{scratch}/cells.csv", "w", newline="") as fh:
        fh.write("\n".join(lines + bad) + "\n")
    row = svd_jobs.svd_error_of_files(spark, f"{scratch}/cells.csv", f"{scratch}/run", k=2).first()
    u, s, vt = np.linalg.svd(matrix[np.ix_(matrix.any(axis=1), matrix.any(axis=0))], full_matrices=False)
    seen = matrix[np.ix_(matrix.any(axis=1), matrix.any(axis=0))]
    want = (((seen - (u[:, :2] * s[:2]) @ vt[:2]) ** 2)[seen != 0]).sum()
    assert (row.k, row.n_accepted, row.n_rejected) == (2, 60, len(bad))
    assert row.squared_error == pytest.approx(want, rel=1e-8)
    reasons = [r.reason for r in spark.read.parquet(f"{scratch}/run/quarantine").orderBy("line_no").collect()]
    assert reasons == ["blank", "too_few_fields", "too_few_fields", *["bad_index"] * 3, *["bad_value"] * 3]


def test_resumed_job_keeps_its_ids(spark, scratch):
    rows = [(10 + k, f"u{k % 6}", f"m{k % 4}", float(k % 5 + 1)) for k in range(30)]
    settings = Settings(iterations=3, blocks=2, rank=3)
    before = spark.createDataFrame(rows, RATING_SCHEMA)
    training_jobs.train_and_decode(before, settings, f"{scratch}/job", stop_after=1)
    # ratings with smaller seqs would number all IDs anew
    later = spark.createDataFrame([(1, "new", "m3", 2.0), (2, "u5", "m2", 3.0), *rows], RATING_SCHEMA)
    resumed, _, _ = training_jobs.train_and_decode(later, settings, f"{scratch}/job")
    straight, _, _ = training_jobs.train_and_decode(before, settings, f"{scratch}/straight")
    assert {(r.side, r.id): r.features for r in resumed.collect()} == {
        (r.side, r.id): r.features for r in straight.collect()
    }


def test_refreshed_vectors_solve_the_ridge_regression(spark):
    rng = np.random.default_rng(3)
    items = {f"m{k}": rng.normal(size=3) for k in range(6)}
    trained, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    ratings = [
        ("new", "m0", 4.0, trained), ("new", "m0", 2.0, trained), ("new", "m3", 5.0, trained),
        ("old", "m1", 3.0, trained), ("old", "m2", 1.0, late),
        ("same", "m1", 3.0, trained), ("same", "unknown", 3.0, late), ("lost", "unknown", 3.0, late),
    ]
    got = refresh_user_vectors(
        spark.createDataFrame(ratings, "user_id string, item_id string, rating double, loaded_at timestamp"),
        spark.createDataFrame([(u, [0.0] * 3) for u in ("old", "same")], "user_id string, features array<double>"),
        spark.createDataFrame([(k, v.tolist()) for k, v in items.items()], "item_id string, features array<double>"),
        trained,
    ).collect()
    assert {(r.user_id, r.status, r.n_ratings) for r in got} == {("new", "new", 3), ("old", "updated", 2)}
    for r in got:
        own = [(items[i], v) for u, i, v, _ in ratings if u == r.user_id]
        q, y = np.array([x for x, _ in own]), np.array([v for _, v in own])
        assert r.features == pytest.approx(np.linalg.solve(q.T @ q + 0.01 * np.eye(3), q.T @ y))


def test_refresh_without_item_vectors_is_empty(spark):
    ratings = spark.createDataFrame([], "user_id string, item_id string, rating double, loaded_at timestamp")
    users = spark.createDataFrame([], "user_id string, features array<double>")
    items = spark.createDataFrame([], "item_id string, features array<double>")
    assert refresh_user_vectors(ratings, users, items, None).count() == 0


def test_iteration_times(spark, scratch):
    rows = [(k, f"u{k % 9}", f"m{k % 7}", 3.0) for k in range(63)]
    got = training_jobs.iteration_times(spark.createDataFrame(rows, RATING_SCHEMA), [1, 3], Settings(), scratch)
    one, three = got.orderBy("blocks").collect()
    assert (one.blocks, one.n_ratings, one.ratings_used) == (1, 63, 63)
    assert three.ratings_used < 63 and min(one.seconds, three.seconds) > 0
