"""Training blocks of nearly equal load.

A training iteration lasts as long as its largest block, and with random blocks that is the one with the most
popular items.  Here the IDs with the most ratings are dealt first, each to the block with the least load so
far.  The many light ones then fill the blocks up to one common level, in a single pass over the table.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratafactor.operators.dictionary import SIDES, IdDictionary, dense_index
from stratafactor.session import materialize, write_and_read

# IDs per side that the Spark driver deals one by one.
HEAVY_IDS = 10_000


def _deal(counts: list[int], blocks: int) -> tuple[list[int], list[int]]:
    """Block of each count, largest first, and the loads of the blocks."""
    free = [(0, b) for b in range(blocks)]
    chosen = []
    for n in counts:
        load, b = free[0]
        heapq.heapreplace(free, (load + n, b))
        chosen.append(b)
    return chosen, [load for load, _ in sorted(free, key=lambda x: x[1])]


def _room(loads: list[int], rest: int) -> list[int]:
    """What each block can take of ``rest`` so that all it is added to end on one level."""
    order = sorted(loads)
    below, level = 0, 0
    for n, load in enumerate(order, 1):
        below += load
        level = -(-(below + rest) // n)
        if n == len(order) or level <= order[n]:
            break
    return [max(0, level - load) for load in loads]


def _fill(light: DataFrame, room: list[int]) -> DataFrame:
    """Blocks for the light IDs: a running sum of their counts runs through the blocks' room."""
    spark = light.sparkSession
    parts = materialize(light.repartition("id").withColumn("part", F.spark_partition_id()), "light-ids")
    before, offsets = 0, []
    for part, total in sorted(parts.groupBy("part").agg(F.sum("n_ratings")).collect()):
        offsets.append((part, before))
        before += total
    starts = F.broadcast(spark.createDataFrame(offsets, "part int, before bigint"))
    own = F.sum("n_ratings").over(Window.partitionBy("part").orderBy("id")) - F.col("n_ratings")
    ends = [F.lit(sum(room[: b + 1])) for b in range(len(room) - 1)]
    place = F.col("before") + F.col("own")
    block = sum((F.when(place >= end, 1).otherwise(0) for end in ends), F.lit(0))
    return parts.withColumn("own", own).join(starts, "part").select("id", "n_ratings", block.cast("int").alias("block"))


def balanced_blocks(counts: DataFrame, blocks: int, heavy_ids: int = HEAVY_IDS) -> DataFrame:
    """``counts(side, id, n_ratings)`` with a ``block`` from 0 to ``blocks`` - 1 for every ID.

    On each side no block's load is above the larger of two numbers: the count of the heaviest ID, and the
    mean load plus the count of the heaviest ID but ``blocks`` others.  ``heavy_ids`` must be above ``blocks``.
    """
    if heavy_ids <= blocks:
        raise ValueError("more IDs than blocks must be dealt one by one")
    counts, done = materialize(counts.select("side", "id", "n_ratings"), "id-counts"), []
    for side in SIDES:
        own = counts.where(F.col("side") == side).select("id", "n_ratings")
        heavy = own.orderBy(F.desc("n_ratings"), "id").limit(heavy_ids).collect()
        chosen, loads = _deal([r["n_ratings"] for r in heavy], blocks)
        rows = [(r["id"], r["n_ratings"], b) for r, b in zip(heavy, chosen, strict=True)]
        dealt = counts.sparkSession.createDataFrame(rows, "id string, n_ratings bigint, block int")
        if len(heavy) == heavy_ids:
            light = own.join(F.broadcast(dealt.select("id")), "id", "left_anti")
            rest = own.agg(F.sum("n_ratings")).first()[0] - sum(loads)
            if rest:
                dealt = dealt.unionByName(_fill(light, _room(loads, rest)))
        done.append(dealt.select(F.lit(side).alias("side"), "id", "n_ratings", "block"))
    return done[0].unionByName(done[1])


def block_dictionary(assigned: DataFrame, blocks: int, path: str) -> IdDictionary:
    """An ID dictionary in which an index modulo ``blocks`` is the ID's block, written to ``path``.

    Indices have gaps where blocks differ in their number of IDs.
    """
    group = F.when(F.col("side") == "user", F.col("block")).otherwise(F.col("block") + blocks)
    numbered, sizes = dense_index(assigned.select("side", "id", group.alias("group")), "id", "place", group_col="group")
    idx = F.col("place") * blocks + F.col("group") % blocks
    table = write_and_read(numbered.select("side", "id", idx.alias("idx")), path)
    n_users = sum(n for g, n in sizes.items() if g < blocks)
    return IdDictionary(table, n_users, sum(sizes.values()) - n_users)
