"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafactor.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy("high").agg(F.min("low").alias("least"))
    near = both.select(F.col("high").alias("node"), F.col("low").alias("far"))
    return (
        near.where("far > node")
        .join(lowest.withColumnRenamed("high", "node"), "node")
        .select(F.col("far").alias("high"), F.least("least", "node").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        edges.join(lowest, "high")
        .where("low > least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(lowest.withColumnRenamed("least", "low"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge: ``node``, ``component``.

    ``edges`` has the columns ``high`` and ``low``, integers with high > low.  Every step is a
    join and an aggregation, so no component gathers in one task; each round is written to the
    shared checkpoint folder, and the rounds stop once the edges are stars that no longer change.
    """
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    edges = materialize(edges.distinct(), "edges")
    before, now = None, state(edges)
    while now != before:
        edges = materialize(_small_star(_large_star(edges)), "stars")
        before, now = now, state(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
