"""The error of a model on many rated pairs, measured again after every iteration.

The pairs are laid out once in tiles: users fall into a few parts, items into a few others, and a tile holds the
pairs of one part of each.  The table is bucketed by tile, so a measurement reads every pair where it lies and
only moves the vectors, each to the tiles of its own part.  A join would move every pair with a vector instead.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.session import path_exists

# Ratings to a tile; one task holds the pairs of a tile.
TILE_ROWS = 2_000_000
# Pairs of a tile whose vectors are side by side in memory at a time.
SLICE = 500_000


def block_partition_keys(spark: SparkSession, blocks: int) -> list[int]:
    """For each block b, a key whose hash partition among ``blocks`` partitions is b.

    Shuffling on these keys gives every block its own task, so no two blocks queue behind each
    other in one task.  Found with one small query using Spark's own partitioning hash.
    """
    probe = (
        spark.range(0, 64 * blocks + 64)
        .select("id", F.pmod(F.hash(F.col("id")), F.lit(blocks)).alias("p"))
        .groupBy("p")
        .agg(F.min("id").alias("key"))
        .collect()
    )
    keys = {r["p"]: r["key"] for r in probe}
    return [int(keys.get(b, b)) for b in range(blocks)]


@dataclass(frozen=True)
class Grid:
    """Parts of the users and of the items; every pair of parts is a tile with its own key."""

    users: int
    items: int
    keys: tuple[int, ...]

    def _key(self, user_part: Column, item_part: Column) -> Column:
        keys = F.array(*[F.lit(k).cast("bigint") for k in self.keys])
        return F.element_at(keys, (user_part * self.items + item_part + 1).cast("int"))

    def tile(self) -> Column:
        """Tile of a pair ``(user_idx, item_idx)``."""
        return self._key(_part("user_idx", self.users), _part("item_idx", self.items))

    def tiles_of_vector(self) -> Column:
        """All tiles that need the vector ``(side, idx)``."""
        return F.when(
            F.col("side") == "user",
            F.transform(F.sequence(F.lit(0), F.lit(self.items - 1)), lambda i: self._key(_part("idx", self.users), i)),
        ).otherwise(
            F.transform(F.sequence(F.lit(0), F.lit(self.users - 1)), lambda u: self._key(u, _part("idx", self.items)))
        )


def _part(idx: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(idx), F.lit(parts)).cast("int")


def grid_for(spark: SparkSession, rows: int, n_users: int, n_items: int) -> Grid:
    """Tiles for so many ratings, cut so that the fewest vectors travel."""
    tiles = max(1, math.ceil(rows / TILE_ROWS))
    sent = lambda users: n_users * math.ceil(tiles / users) + n_items * users
    users = min(range(1, tiles + 1), key=sent)
    items = math.ceil(tiles / users)
    return Grid(users, items, tuple(block_partition_keys(spark, users * items)))


@dataclass(frozen=True)
class TiledPairs:
    """Pairs ``(tile, user_idx, item_idx, value, weight, ...)``, each in its tile of ``grid``."""

    table: DataFrame
    grid: Grid


def tiled_pairs(encoded: DataFrame, n_users: int, n_items: int, summed: list[Column], path: str, where: str = "true") -> TiledPairs:
    """Distinct pairs of the stored ratings ``encoded`` with their aggregates ``summed``, in tiles under ``path``.

    ``summed`` must have a ``value`` and a ``weight``.  ``where`` is a condition on the aggregates.  A table that an
    earlier run completed there is used again.
    """
    spark = encoded.sparkSession
    grid = grid_for(spark, encoded.count(), n_users, n_items)
    path, n = f"{path}/{grid.users}x{grid.items}", len(grid.keys)
    # the session's catalog knows about buckets; the entry goes again once the table is found, the files stay
    name = f"tiles_{uuid.uuid4().hex}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        schema = spark.read.parquet(path).schema.toDDL()
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY (tile) INTO {n} BUCKETS LOCATION '{path}'")
    else:
        pairs = encoded.withColumn("tile", grid.tile()).repartition(n, "tile").groupBy("tile", "user_idx", "item_idx").agg(*summed)
        pairs.where(where).write.bucketBy(n, "tile").sortBy("user_idx", "item_idx").option("path", path).mode("overwrite").saveAsTable(name)
    table = spark.table(name).select("*")
    spark.sql(f"DROP TABLE {name}")
    return TiledPairs(table, grid)


def _vectors(rows: pa.Table, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Indices of one side in ascending order, and their vectors."""
    own = rows.filter(pc.equal(rows["side"], side))
    idx = own["idx"].to_numpy()
    numbers = np.concatenate([np.empty(0), *(c.flatten().to_numpy() for c in own["features"].chunks)])
    order = np.argsort(idx)
    return idx[order], numbers.reshape(len(idx), -1 if len(idx) else 0)[order]


def _tile_error(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Weighted squared error of one tile; pairs that lack a vector are left out."""
    sides = {side: _vectors(vectors, side) for side in ("user", "item")}
    errors = []
    for start in range(0, len(pairs), SLICE):
        part = pairs.slice(start, SLICE)
        known, rows = np.ones(len(part), bool), []
        for side, (idx, numbers) in sides.items():
            wanted = part[f"{side}_idx"].to_numpy()
            at = np.searchsorted(idx, wanted)
            known &= np.append(idx, -1)[at] == wanted
            rows.append((numbers, at))
        p, q = (numbers[at[known]] for numbers, at in rows)
        with np.errstate(over="ignore", invalid="ignore"):
            off = part["value"].to_numpy()[known] - np.einsum("ij,ij->i", p, q)
            errors.append(float(np.sum(part["weight"].to_numpy()[known] * off * off)))
    return pa.table({"error": pa.array([sum(errors)] if errors else [], pa.float64())})


def tile_errors(pairs: TiledPairs, factors: DataFrame) -> DataFrame:
    """One ``error`` per tile: the sum of ``weight * (value - p . q)^2`` with ``factors(side, idx, features)``."""
    sent = factors.select(F.explode(pairs.grid.tiles_of_vector()).alias("tile"), "side", "idx", "features")
    own = pairs.table.select("tile", "user_idx", "item_idx", "value", "weight")
    return own.groupBy("tile").cogroup(sent.groupBy("tile")).applyInArrow(_tile_error, "error double")


def squared_error(pairs: TiledPairs, factors: DataFrame) -> float:
    """Sum of :func:`tile_errors`."""
    return tile_errors(pairs, factors).agg(F.sum("error")).first()[0] or 0.0
