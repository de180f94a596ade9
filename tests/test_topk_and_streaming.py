"""All-pairs scorers against brute force, and streaming jobs against batch results."""

import numpy as np
import pytest
from stratafactor.streaming import ingest

VEC = "features array<double>"


def _vectors(spark, id_col, n, dim, seed):
    rng = np.random.default_rng(seed)
    rows = [(f"{id_col[0]}{j:03d}", [float(x) for x in rng.integers(-2, 3, dim)]) for j in range(n)]
    return rows, spark.createDataFrame(rows, f"{id_col} string, {VEC}")


FEED_SCHEMA = ingest.RATING_FEED_SCHEMA


def _feed_files(spark, folder, batches):
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part={n:03d}"
        )


def _row(seq, user, item, rating, loaded="2020-01-01 00:00:00"):
    import datetime as dt

    ts = dt.datetime.fromisoformat(loaded)
    return (seq, user, item, rating, ts, ts, "web")


def test_streaming_ingest_restarts_without_repeating_rows(spark, scratch):
    src = f"{scratch}/feed"
    _feed_files(spark, src, [[_row(1, "u1", "m1", 4.0), _row(2, "u2", "m1", None)]])

    def feed():
        return ingest.rating_feed(spark, f"{src}/*", max_files_per_trigger=1)

    ingest.ingest_ratings(feed(), f"{scratch}/out", f"{scratch}/ck")
    # later arrivals: a late copy of seq 1, a new record and a NaN rating
    spark.createDataFrame(
        [_row(1, "u1", "m1", 4.0), _row(3, "u1", "m2", 2.0), _row(4, "u3", "m2", float("nan"))],
        FEED_SCHEMA,
    ).coalesce(1).write.parquet(f"{src}/part=001")
    ingest.ingest_ratings(feed(), f"{scratch}/out", f"{scratch}/ck")
    valid = sorted(r.seq for r in spark.read.parquet(f"{scratch}/out/valid").collect())
    bad = sorted((r.seq, r.reason) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect())
    assert valid == [1, 3]
    assert bad == [(2, "null_rating"), (4, "nan_rating")]


def test_streaming_counts_and_dictionary(spark, scratch):
    src = f"{scratch}/feed"
    _feed_files(spark, src, [
        [_row(1, "u1", "m1", 4.0), _row(2, "u2", "m1", 2.0)],
        [_row(1, "u1", "m1", 4.0), _row(3, "u2", "m2", 5.0, "2021-01-01 00:00:00")],
    ])

    def feed():
        return ingest.rating_feed(spark, f"{src}/*", max_files_per_trigger=1)

    ingest.item_rating_counts(feed(), f"{scratch}/counts", f"{scratch}/ck1")
    got = {r.item_id: (r.n_ratings, r.rating_sum) for r in ingest.current_item_counts(spark, f"{scratch}/counts").collect()}
    assert got == {"m1": (2, 6.0), "m2": (1, 5.0)}
    ingest.id_dictionary_stream(feed(), f"{scratch}/ids", f"{scratch}/ck2")
    ids = {(r.side, r.id): r.idx for r in ingest.current_id_dictionary(spark, f"{scratch}/ids").collect()}
    assert ids == {("user", "u1"): 0, ("user", "u2"): 1, ("item", "m1"): 0, ("item", "m2"): 1}
    # a restart with nothing new changes nothing
    ingest.id_dictionary_stream(feed(), f"{scratch}/ids", f"{scratch}/ck2")
    again = {(r.side, r.id): r.idx for r in ingest.current_id_dictionary(spark, f"{scratch}/ids").collect()}
    assert again == ids
