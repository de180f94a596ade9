"""Streaming jobs over the ratings table as a feed: each takes ``(spark, folder)``.

The feed is the ``ratings`` parquet data under ``folder``; each job runs until it has
processed everything that has arrived (``availableNow``) and returns its current result.
Checkpoints and outputs live in a fresh folder under ``spark.checkpoint.dir``; running the
same job again with that folder continues it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafactor.session import new_work_folder, read_table
from stratafactor.streaming import ingest


def feed_path(folder: str) -> str:
    """A glob matching the ratings table's parquet data in ``folder``."""
    return f"{folder.rstrip('/')}/rating[s].parquet"


def streaming_rating_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Current table of valid rating records, once per seq, with invalid ones quarantined."""
    work = new_work_folder(spark, "stream-ingest")
    feed = ingest.rating_feed(spark, feed_path(folder))
    ingest.ingest_ratings(feed, f"{work}/out", f"{work}/checkpoints")
    return spark.read.parquet(f"{work}/out/valid")


def streaming_item_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-item valid rating count, sum and latest load time, kept by a streaming aggregation."""
    work = new_work_folder(spark, "stream-counts")
    feed = ingest.rating_feed(spark, feed_path(folder))
    ingest.item_rating_counts(feed, f"{work}/out", f"{work}/checkpoint")
    return ingest.current_item_counts(spark, f"{work}/out")


def streaming_id_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """User and item dictionaries extended batch by batch as ratings arrive."""
    work = new_work_folder(spark, "stream-ids")
    feed = ingest.rating_feed(spark, feed_path(folder))
    ingest.id_dictionary_stream(feed, f"{work}/out", f"{work}/checkpoint")
    return ingest.current_id_dictionary(spark, f"{work}/out")


def streaming_user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """User vectors kept current by the stream of ratings, with the item vectors of the trained model."""
    work = new_work_folder(spark, "stream-users")
    feed = ingest.rating_feed(spark, feed_path(folder))
    ingest.user_vectors(feed, read_table(spark, folder, "item_factors"), f"{work}/out", f"{work}/checkpoint")
    return ingest.current_user_vectors(spark, f"{work}/out")
