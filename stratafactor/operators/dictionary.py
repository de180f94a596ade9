"""ID dictionaries: dense first-seen numbering of user and item IDs, encoding and decoding.

Training works on dense integer indices.  Each side (users, items) gets its own dictionary:
the distinct IDs numbered 0, 1, 2, ... in the order of the smallest ``seq`` at which they
appear.  Numbering is distributed: the IDs are range-partitioned by first ``seq``, numbered
within each partition, and shifted by the sizes of the partitions before them, so no single
task ever holds all IDs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafactor.session import materialize, write_and_read

SIDES = ("user", "item")
SIDE_COLUMN = {"user": "user_id", "item": "item_id"}
# A side with at most so many IDs goes to every executor, and the ratings stay where they are.
BROADCAST_IDS = 100_000


def dense_index(
    df: DataFrame, order_cols, idx_col: str = "idx", start: int = 0, group_col: str | None = None
):
    """Number the rows of ``df`` densely from ``start`` in the order of ``order_cols``.

    With ``group_col`` the numbering restarts at ``start`` for every value of that column
    (which is then sorted first), so several dictionaries are numbered in one pass.
    Returns ``(numbered, counts)``: counts is the row total, or a dict of totals per group.
    The order columns must not tie within a group.  The work is spread over
    ``spark.sql.shuffle.partitions`` range partitions; only one count per partition and
    group reaches the driver.
    """
    spark = df.sparkSession
    if isinstance(order_cols, str):
        order_cols = [order_cols]
    keys = ([group_col] if group_col else []) + list(order_cols)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    tagged = materialize(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_mid", F.monotonically_increasing_id()
        ),
        "numbering",
    )
    grp = F.col(group_col) if group_col else F.lit(0)
    sizes = sorted(
        (r["_pid"], r["_m0"], r["_g"], r["_n"])
        for r in tagged.groupBy("_pid", grp.alias("_g"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
        .collect()
    )
    running, offsets = {}, []
    for pid, m0, g, n in sizes:
        before = running.get(g, start)
        offsets.append((pid, g, before - m0))
        running[g] = before + n
    totals = {g: v - start for g, v in running.items()}
    if not offsets:
        numbered = tagged.drop("_pid", "_mid").withColumn(idx_col, F.lit(None).cast("bigint"))
        return numbered, ({} if group_col else 0)
    gtype = "bigint" if not group_col else dict(df.dtypes)[group_col]
    shift = spark.createDataFrame(offsets, f"_pid int, _g {gtype}, _shift bigint")
    joined = tagged.withColumn("_g", grp).join(F.broadcast(shift), ["_pid", "_g"])
    numbered = joined.withColumn(idx_col, (F.col("_mid") + F.col("_shift")).cast("bigint"))
    numbered = numbered.drop("_pid", "_mid", "_shift", "_g")
    return numbered, (totals if group_col else totals.get(0, 0))


def first_seen(valid: DataFrame, side: str) -> DataFrame:
    """Distinct IDs of one side with the smallest ``seq`` at which each appears."""
    col = SIDE_COLUMN[side]
    return valid.groupBy(F.col(col).alias("id")).agg(F.min("seq").alias("first_seq"))


@dataclass
class IdDictionary:
    """Both sides' dictionaries in one table ``(side, id, idx)``, with their sizes."""

    table: DataFrame
    n_users: int
    n_items: int

    def side(self, side: str) -> DataFrame:
        return self.table.where(F.col("side") == side).select("id", "idx")

    def size(self, side: str) -> int:
        return self.n_users if side == "user" else self.n_items


def id_dictionary(valid: DataFrame, path: str | None = None) -> IdDictionary:
    """Build the user and item dictionaries of valid ratings ``(seq, user_id, item_id, ...)``.

    Columns of the table: side, id, idx.  Per side, idx runs from 0 without gaps.  When
    ``path`` is given the table is written there as parquet and read back, so decoding and
    later jobs reuse it.
    """
    firsts = first_seen(valid, "user").select(F.lit("user").alias("side"), "id", "first_seq")
    firsts = firsts.unionByName(
        first_seen(valid, "item").select(F.lit("item").alias("side"), "id", "first_seq")
    )
    numbered, sizes = dense_index(firsts, "first_seq", group_col="side")
    table = numbered.select("side", "id", "idx")
    if path is not None:
        table = write_and_read(table, path)
    return IdDictionary(table, sizes.get("user", 0), sizes.get("item", 0))


def extend_dictionary(known: IdDictionary, valid: DataFrame, path: str) -> IdDictionary:
    """``known`` with the IDs of ``valid`` that it lacks numbered behind its own; written to ``path``."""
    table, sizes = known.table.select("side", "id", "idx"), []
    for side in SIDES:
        new = first_seen(valid, side).join(known.side(side), "id", "left_anti")
        numbered, added = dense_index(new, "first_seq", start=known.size(side))
        table = table.unionByName(numbered.select(F.lit(side).alias("side"), "id", "idx"))
        sizes.append(known.size(side) + added)
    return IdDictionary(write_and_read(table, path), *sizes)


def encode_ratings(valid: DataFrame, dictionary: IdDictionary) -> DataFrame:
    """Replace IDs with dense indices: ``(seq, item_idx, user_idx, rating)``, item first.

    A repeated ID keeps its first index; every rating row is kept, repeats of a pair too.
    """
    users, items = (
        dictionary.side(side).select(F.col("id").alias(f"{side}_id"), F.col("idx").alias(f"{side}_idx"))
        for side in SIDES
    )
    # both sides lie in one table, so Spark cannot tell by its size that one of them is small
    if dictionary.n_items <= BROADCAST_IDS:
        items = F.broadcast(items)
    if dictionary.n_users <= BROADCAST_IDS:
        users = F.broadcast(users)
    return valid.join(items, "item_id").join(users, "user_id").select("seq", "item_idx", "user_idx", "rating")


def decode_factors(factors: DataFrame, dictionary: IdDictionary) -> DataFrame:
    """Attach original IDs to vectors held by index: ``(side, id, features)``.

    Joined on ``(side, idx)``, so each ID receives exactly its own index's vector.
    """
    return factors.join(dictionary.table, ["side", "idx"]).select("side", "id", "features")


def rating_counts(valid: DataFrame) -> DataFrame:
    """Valid ratings per user and per item: ``(side, id, n_ratings)``.

    Repeated ratings of a pair all count.  Partial aggregation before the shuffle keeps a
    very popular item from landing whole in one task.
    """
    parts = [
        valid.groupBy(F.col(SIDE_COLUMN[s]).alias("id"))
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .select(F.lit(s).alias("side"), "id", "n_ratings")
        for s in SIDES
    ]
    return parts[0].unionByName(parts[1])


def first_seen_order_sql(side_col: str) -> str:
    return (
        f"SELECT {side_col} AS id, row_number() OVER (ORDER BY min(seq)) - 1 AS idx "
        f"FROM valid GROUP BY {side_col}"
    )


VALID_RATINGS_CTE = """
WITH valid AS (
  SELECT seq, any_value(user_id) AS user_id, any_value(item_id) AS item_id,
         any_value(rating) AS rating
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY seq
)
"""

RATING_ID_DICTIONARY_SQL = (
    VALID_RATINGS_CTE
    + "SELECT 'user' AS side, id, idx FROM ("
    + first_seen_order_sql("user_id")
    + ") UNION ALL SELECT 'item' AS side, id, idx FROM ("
    + first_seen_order_sql("item_id")
    + ")"
)

ENCODED_RATINGS_SQL = (
    VALID_RATINGS_CTE
    + ", u AS ("
    + first_seen_order_sql("user_id")
    + "), i AS ("
    + first_seen_order_sql("item_id")
    + ") SELECT v.seq, i.idx AS item_idx, u.idx AS user_idx, v.rating FROM valid v "
    "JOIN u ON v.user_id = u.id JOIN i ON v.item_id = i.id"
)

RATING_COUNTS_SQL = (
    VALID_RATINGS_CTE
    + "SELECT 'user' AS side, user_id AS id, count(*) AS n_ratings FROM valid GROUP BY user_id "
    "UNION ALL SELECT 'item', item_id, count(*) FROM valid GROUP BY item_id"
)
