"""Incremental jobs over an append-only feed of rating records (Structured Streaming).

The feed is a folder (or glob) of parquet files that only ever gains files.  Records may
arrive in any order, very late, and a record's copies may arrive far apart, so
de-duplication by ``seq`` keeps state for every seq seen; the state lives in the
checkpoint and is partitioned over ``spark.sql.shuffle.partitions`` state-store tasks.
A watermark is deliberately not used: it would drop late first copies, losing records.

Every job runs with ``availableNow`` by default (process what has arrived, then stop), so it
can be scheduled like a batch job; each restart with the same checkpoint continues exactly
where the last run stopped, without losing or repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratafactor.operators.dictionary import dense_index
from stratafactor.operators.refresh import ridge_sums, ridge_vectors, vector_length
from stratafactor.session import list_folders
from stratafactor.sources.ratings import is_valid_rating

RATING_FEED_SCHEMA = (
    "seq bigint, user_id string, item_id string, rating double, rated_at timestamp, "
    "loaded_at timestamp, source string"
)

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def rating_feed(
    spark: SparkSession, source: str, schema: StructType | str = RATING_FEED_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, spark: SparkSession, available_now: bool):
    """Start a query with its state in RocksDB on disk, as the state grows with every seq seen.

    A query that goes on from a checkpoint keeps the kind of store it was started with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, STATE_STORE)
    try:
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(key, before)
    if available_now:
        query.awaitTermination()
    return query


def ingest_ratings(
    feed: DataFrame, output: str, checkpoint: str, available_now: bool = True
):
    """Keep a current table of valid rating records and a quarantine of invalid ones.

    Writes ``{output}/valid`` (one row per seq of a valid rating, columns unchanged) and
    ``{output}/quarantine`` (seq, user_id, item_id, reason), each with its own checkpoint
    under ``checkpoint``.  A seq already written is never written again.
    """
    cols = ["seq", "user_id", "item_id", "rating", "rated_at", "loaded_at"]
    valid = feed.where(is_valid_rating()).select(*cols).dropDuplicates(["seq"])
    bad = (
        feed.where(~is_valid_rating())
        .select(
            "seq",
            "user_id",
            "item_id",
            F.when(F.col("rating").isNull(), F.lit("null_rating"))
            .otherwise(F.lit("nan_rating"))
            .alias("reason"),
        )
        .dropDuplicates(["seq"])
    )
    queries = []
    for name, df in (("valid", valid), ("quarantine", bad)):
        w = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .option("path", f"{output}/{name}")
        )
        queries.append(_run(w, feed.sparkSession, available_now))
    return queries


def item_rating_counts(
    feed: DataFrame, output: str, checkpoint: str, available_now: bool = True
):
    """Per-item count, sum and latest load time of valid ratings, kept up to date.

    Each micro-batch writes the items it changed to ``{output}/batch=N`` (overwriting that
    folder if the batch is replayed after a failure); :func:`current_item_counts` reads the
    latest row per item.  Copies of a seq are counted once.
    """
    counts = (
        feed.where(is_valid_rating())
        .select("seq", "item_id", "rating", "loaded_at")
        .dropDuplicates(["seq"])
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )

    def write_changes(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    w = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    return _run(w, feed.sparkSession, available_now)


def latest_changes(spark: SparkSession, output: str, key: str) -> DataFrame:
    """The row that the latest batch under ``output`` has for each ``key``."""
    changes = spark.read.parquet(output)
    rest = [c for c in changes.columns if c not in (key, "batch")]
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*rest), F.col("batch")).alias("latest"))
    return latest.select(key, "latest.*")


def current_item_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest row per item among the change batches written by :func:`item_rating_counts`."""
    return latest_changes(spark, output, "item_id")


def user_vectors(
    feed: DataFrame, item_vectors: DataFrame, output: str, checkpoint: str, reg: float = 0.01, available_now: bool = True
):
    """Keep user vectors current while ratings stream in and the item vectors stay as they are.

    A user's vector is the ridge regression of all their usable ratings on the vectors of the rated items,
    so new users have one from their first rating on.  The stream keeps its sums of products, a few numbers
    per user, and each micro-batch solves them anew for the users it brings ratings of.  Copies of a seq
    are counted once, however far apart they arrive.  Changed users go to ``{output}/batch=N``, which a replayed
    batch overwrites; :func:`current_user_vectors` reads the latest row per user.
    """
    known = item_vectors.where(F.col("features").isNotNull()).select("item_id", "features")
    rank = vector_length(known)
    sums = (
        feed.where(is_valid_rating())
        .select("seq", "user_id", "item_id", "rating", "loaded_at")
        .dropDuplicates(["seq"])
        .join(known, "item_id")
        # else the sums would travel, which are many times as wide as a vector
        .repartition("user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"), F.max("loaded_at").alias("last_loaded_at"), *ridge_sums(rank))
    )

    def write_changes(batch: DataFrame, batch_id: int):
        ridge_vectors(batch, rank, reg).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    w = sums.writeStream.outputMode("update").foreachBatch(write_changes).option("checkpointLocation", checkpoint)
    return _run(w, feed.sparkSession, available_now)


def current_user_vectors(spark: SparkSession, output: str) -> DataFrame:
    """``(user_id, n_ratings, last_loaded_at, features)``: the latest row per user of :func:`user_vectors`."""
    return latest_changes(spark, output, "user_id")


def id_dictionary_stream(
    feed: DataFrame, output: str, checkpoint: str, available_now: bool = True
):
    """Extend the user and item dictionaries as ratings arrive, never renumbering an ID.

    Each micro-batch numbers the IDs it sees for the first time, continuing after the
    IDs written by earlier batches, lower first seq first, and writes them to
    ``{output}/batch=N``.  A replayed batch compares only against earlier batches and
    overwrites its own folder, so a restart neither skips nor repeats numbers.
    """

    def extend(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        valid = batch.where(is_valid_rating()).select("seq", "user_id", "item_id")
        earlier = [
            n for n in list_folders(spark, output)
            if n.startswith("batch=") and int(n.split("=", 1)[1]) < batch_id
        ]
        known = None
        if earlier:
            known = spark.read.parquet(*[f"{output}/{n}" for n in earlier])
        parts = []
        for side, col in (("user", "user_id"), ("item", "item_id")):
            firsts = valid.groupBy(F.col(col).alias("id")).agg(F.min("seq").alias("first_seq"))
            start = 0
            if known is not None:
                mine = known.where(F.col("side") == side)
                firsts = firsts.join(mine.select("id"), "id", "left_anti")
                start = mine.count()
            numbered, _ = dense_index(firsts, "first_seq", start=start)
            parts.append(numbered.select(F.lit(side).alias("side"), "id", "idx"))
        parts[0].unionByName(parts[1]).write.mode("overwrite").parquet(
            f"{output}/batch={batch_id}"
        )

    w = feed.writeStream.foreachBatch(extend).option("checkpointLocation", checkpoint)
    return _run(w, feed.sparkSession, available_now)


def current_id_dictionary(spark: SparkSession, output: str) -> DataFrame:
    """``(side, id, idx)``: every ID numbered so far by :func:`id_dictionary_stream`."""
    return spark.read.parquet(output).select("side", "id", "idx")


STREAMING_RATING_INGEST_SQL = """
SELECT seq, any_value(user_id) AS user_id, any_value(item_id) AS item_id,
       any_value(rating) AS rating, any_value(rated_at) AS rated_at,
       any_value(loaded_at) AS loaded_at
FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY seq
"""

STREAMING_ITEM_RATING_COUNTS_SQL = """
WITH valid AS (
  SELECT seq, any_value(item_id) AS item_id, any_value(rating) AS rating,
         any_value(loaded_at) AS loaded_at
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY seq
)
SELECT item_id, count(*) AS n_ratings, sum(rating) AS rating_sum,
       max(loaded_at) AS last_loaded_at
FROM valid GROUP BY item_id
"""
