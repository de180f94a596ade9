"""Typed rating records: delivery de-duplication, validity rules and the quarantine.

A rating record is identified by ``seq``.  A record may be delivered more than once, and all
copies are identical, so every job first keeps one row per ``seq``.  A record is *valid* for
training when its rating is neither null nor NaN; zeros, half stars and out-of-range values
are kept as delivered.  IDs are compared exactly as written (case, spaces, Unicode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ("seq", "user_id", "item_id", "rating")


def once_per_seq(ratings: DataFrame, columns=None) -> DataFrame:
    """One row per ``seq``; ``columns`` (default: all) are kept.

    Copies of a record are identical, so any copy may be kept.  The de-duplication
    shuffles on ``seq``, which is near-unique and therefore never skewed.
    """
    if columns is not None:
        cols = list(dict.fromkeys(["seq", *columns]))
        ratings = ratings.select(*cols)
    return ratings.dropDuplicates(["seq"])


def is_valid_rating(rating="rating"):
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.isNotNull() & ~F.isnan(r)


def valid_deliveries(ratings: DataFrame, columns=RATING_COLUMNS) -> DataFrame:
    """Every delivered copy of the ratings usable for training.

    For results that copies cannot change (distinct IDs or pairs, a smallest ``seq``): they
    need no shuffle to remove them.
    """
    return ratings.where(is_valid_rating()).select(*columns)


def valid_ratings(ratings: DataFrame, columns=RATING_COLUMNS) -> DataFrame:
    """Ratings usable for training: once per ``seq``, rating neither null nor NaN.

    The validity filter runs before the de-duplication shuffle, so rejected rows are never
    shipped.
    """
    cols = list(dict.fromkeys(["seq", "rating", *columns]))
    kept = ratings.select(*cols).where(is_valid_rating())
    return kept.dropDuplicates(["seq"]).select(*columns)


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Records training cannot use, once per ``seq``, with the reason.

    Columns: seq, user_id, item_id, reason ('null_rating' or 'nan_rating').  Together with
    :func:`valid_ratings` every distinct ``seq`` is accounted for exactly once.
    """
    bad = ratings.select("seq", "user_id", "item_id", "rating").where(~is_valid_rating())
    return bad.dropDuplicates(["seq"]).select(
        "seq",
        "user_id",
        "item_id",
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .otherwise(F.lit("nan_rating"))
        .alias("reason"),
    )


def repeated_deliveries(ratings: DataFrame) -> DataFrame:
    """Records delivered more than once: seq and the number of copies (2 or more)."""
    return (
        ratings.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail clearly when ``df`` is empty (checked with a one-row probe, not a full count)."""
    if not df.take(1):
        raise ValueError(f"{what}: the input has no rows")
    return df


RATING_QUARANTINE_SQL = """
SELECT seq, any_value(user_id) AS user_id, any_value(item_id) AS item_id,
       CASE WHEN any_value(rating) IS NULL THEN 'null_rating' ELSE 'nan_rating' END AS reason
FROM ratings
WHERE rating IS NULL OR isnan(rating)
GROUP BY seq
"""

REPEATED_DELIVERIES_SQL = """
SELECT seq, count(*) AS copies FROM ratings GROUP BY seq HAVING count(*) >= 2
"""
