"""ID dictionaries, encoding, decoding, counts and shape on small hand-made ratings."""

import pytest
from pyspark.sql import functions as F

from stratafactor.operators import dictionary as dic
from stratafactor.sources import ratings as rs

SCHEMA = "seq bigint, user_id string, item_id string, rating double"

# First-seen order differs from sorted order on purpose; seq 5 repeats seq 4 as a copy.
RATINGS = [
    (0, "u9", "m5", 5.0),
    (1, "u1", "m2", 3.0),
    (2, "u9", "m2", 4.0),
    (3, "u4", "m5", 1.0),
    (4, "u1", "m7", 2.0),
    (4, "u1", "m7", 2.0),
    (6, " u1", "m7", None),
    (7, "U1", "m2", float("nan")),
]


@pytest.fixture()
def valid(spark):
    return rs.valid_ratings(spark.createDataFrame(RATINGS, SCHEMA))


def test_first_seen_numbering(valid):
    d = dic.id_dictionary(valid)
    got = {(r.side, r.id): r.idx for r in d.table.collect()}
    assert got == {
        ("user", "u9"): 0, ("user", "u1"): 1, ("user", "u4"): 2,
        ("item", "m5"): 0, ("item", "m2"): 1, ("item", "m7"): 2,
    }
    assert (d.n_users, d.n_items) == (3, 3)


def test_encoding_keeps_each_rating_and_its_first_index(valid):
    d = dic.id_dictionary(valid)
    enc = {r.seq: (r.user_idx, r.item_idx) for r in dic.encode_ratings(valid, d).collect()}
    assert enc == {0: (0, 0), 1: (1, 1), 2: (0, 1), 3: (2, 0), 4: (1, 2)}


def test_decoding_gives_each_id_its_own_vector(spark, valid):
    d = dic.id_dictionary(valid)
    vectors = d.table.select("side", "idx", F.array(F.col("idx").cast("double")).alias("features"))
    got = {(r.side, r.id): r.features for r in dic.decode_factors(vectors, d).collect()}
    assert got[("user", "u9")] == [0.0] and got[("user", "u1")] == [1.0]
    assert got[("user", "u4")] == [2.0] and len(got) == 6


def test_quarantine_and_copies(spark):
    raw = spark.createDataFrame(RATINGS, SCHEMA)
    q = {r.seq: r.reason for r in rs.rating_quarantine(raw).collect()}
    assert q == {6: "null_rating", 7: "nan_rating"}
    copies = {r.seq: r.copies for r in rs.repeated_deliveries(raw).collect()}
    assert copies == {4: 2}


def test_ids_compare_exactly(valid):
    ids = {r.id for r in dic.id_dictionary(valid).table.collect()}
    assert " u1" not in ids and "U1" not in ids  # both only had invalid ratings
