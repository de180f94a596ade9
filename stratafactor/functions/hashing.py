"""Seeded pseudo-random numbers as column expressions.

Spark's ``rand(seed)`` depends on how the data is partitioned, so a re-run on a different
cluster, or a retried task, could draw other numbers.  Random draws here are instead a pure
function of their inputs: Spark's built-in 64-bit xxHash of a tag, the side, the seed, the
iteration or component and the index.  The same seed gives the same initial vectors and the
same buckets however the data is split, and the expression stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2**53)


def _part(p) -> Column:
    if isinstance(p, Column):
        return p
    return F.lit(p)


def seeded_hash(*parts) -> Column:
    """Signed 64-bit xxHash of the parts."""
    return F.xxhash64(*[_part(p) for p in parts])


def uniform01(*parts) -> Column:
    """A value uniform on [0, 1) drawn from the parts (the top 53 bits of the hash)."""
    return F.shiftrightunsigned(seeded_hash(*parts), 11).cast("double") / F.lit(TWO_POW_53)


def bucket(num_buckets: int, *parts) -> Column:
    """A bucket in 0 .. num_buckets-1 drawn from the parts."""
    return F.pmod(seeded_hash(*parts), F.lit(num_buckets)).cast("int")


def block_of(side: str, idx: Column, blocks: int, seed: int, iteration) -> Column:
    """Training bucket of one user or item index in one iteration.

    The side is part of the key, so users and items draw independently: a user and an item
    with equal indices are not tied to the same bucket.
    """
    if blocks == 1:
        return F.lit(0)
    return bucket(blocks, "block", side, seed, iteration, idx.cast("bigint"))


def init_value(side: str | Column, idx: Column, seed: int, component) -> Column:
    """Initial factor value of one component of one vector, uniform on [0, 1)."""
    return uniform01("init", side, seed, idx.cast("bigint"), component)
