"""Shards of nearly equal size: the smallest feasible capacity over ordered groups that stay whole.

Documents are ordered by a hash of their text and gathered in a fixed number of groups, so equal
texts always share one.  The sizes of the groups, a list whose length does not depend on the
data, decide the cuts: binary search finds the smallest capacity with which a greedy pass needs
no more shards than allowed.  Only DataFrame functions run on the data.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratafactor.session import materialize, read_table

GROUP_BITS = 15
SALTS = 8
ROW_BYTES = 8


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ordered groups into shards so that the largest shard is as small as possible.

    Returns the first group of shards 1, 2 and so on.  Among the cuts that keep to the smallest
    feasible capacity, each is placed as near to equal shares as it can be.
    """
    ends = [0, *accumulate(sizes)]
    total = ends[-1]

    def greedy(capacity: int) -> list[int]:
        cuts = [0]
        for _ in range(shards):
            cuts.append(bisect_right(ends, ends[cuts[-1]] + capacity) - 1)
        return cuts

    low, high = max([*sizes, -(-total // shards), 0]), total
    while low < high:
        middle = (low + high) // 2
        if greedy(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    latest = greedy(low)
    earliest = [len(sizes)]
    for _ in range(shards):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    earliest.reverse()
    cuts = [0]
    for k in range(1, shards):
        ideal = total * k // shards
        near = bisect_left(ends, ideal)
        if near and ideal - ends[near - 1] < ends[min(near, len(sizes))] - ideal:
            near -= 1
        reach = bisect_right(ends, ends[cuts[-1]] + low) - 1
        cuts.append(max(cuts[-1], min(max(near, earliest[k]), latest[k], reach)))
    return cuts[1:]


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put documents into ``shards`` of nearly equal bytes, equal texts always together.

    Reads ``doc_id`` and ``text`` and ignores all other columns.  A document's size is the UTF-8
    length of its text (none for null) plus eight bytes.  Returns one row per input row:
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the place in the shard without
    gaps from 0.  Null and empty texts count as equal.  With fewer groups than shards, some
    shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int").alias("group"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
        ),
        "sizes",
    )
    parts = rows.groupBy("group", "salt").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    groups = sorted(parts.groupBy("group").agg(F.sum("bytes")).collect())
    cuts = cut_points([size for _, size in groups], shards)
    firsts = [groups[c][0] if c < len(groups) else 1 << GROUP_BITS for c in cuts]
    shard = sum(((F.col("group") >= first).cast("int") for first in firsts), F.lit(0))

    before = Window.partitionBy("shard").orderBy("group", "salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("shard", shard).select(
        "group", "salt", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    # at most 2 ** GROUP_BITS * SALTS rows of four numbers, whatever the number of documents
    own = Window.partitionBy("group", "salt").orderBy("doc_id")
    return rows.join(F.broadcast(starts), ["group", "salt"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.row_number().over(own) - 1).alias("slot")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table in 24 shards whose sizes in bytes are nearly equal."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
