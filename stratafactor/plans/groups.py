"""Groups of users and of items with alike ratings (co-clustering).

A rating is predicted by the mean of all ratings between its user's group and its item's group.  Users are put
into the group that fits their ratings best while the item groups stay, then items likewise, and so on; every
step lowers the squared error.  It starts from the singular vectors of the ratings less their mean, in which
IDs with alike ratings lie close together, since random starts often end in a poor solution.

A step adds up each ID's ratings per group of the other side, so an ID with very many ratings is one row, and
only the groups' means pass through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.operators import dictionary as dic
from stratafactor.operators import tall
from stratafactor.plans import svd as sv
from stratafactor.session import discard, materialize, new_work_folder, read_table, write_and_read
from stratafactor.sources.ratings import require_rows, valid_ratings

GROUPS = 5
# Vectors from which the first groups are made; all others join the nearest.
START_SAMPLE = 20_000
# The steps end once no more than this share of the IDs changes its group.
SETTLED = 0.005

def _centres(points: np.ndarray, groups: int, seed: int, starts: int = 20, rounds: int = 30) -> np.ndarray:
    """The best of several k-means runs, each started from points that lie far apart."""
    draw, best = np.random.default_rng(seed), (np.inf, None)
    for _ in range(starts):
        centres = points[[draw.integers(len(points))]]
        while len(centres) < groups:
            far = np.square(points[:, None] - centres).sum(axis=2).min(axis=1)
            chance = far / far.sum() if far.sum() > 0 else None
            centres = np.vstack([centres, points[draw.choice(len(points), p=chance)]])
        for _ in range(rounds):
            distance = np.square(points[:, None] - centres).sum(axis=2)
            own = distance.argmin(axis=1)
            centres = np.array([points[own == g].mean(axis=0) if (own == g).any() else centres[g] for g in range(groups)])
        best = min(best, (distance.min(axis=1).sum(), centres), key=lambda x: x[0])
    return best[1]


def _first_groups(cells: DataFrame, vectors: DataFrame, side: str, rank: int, groups: int, seed: int) -> DataFrame:
    """``(idx, group_no)`` of each ID of ``side`` by the mean singular vector of the IDs it has ratings with.

    ``vectors`` are those of the other side; they are weighted by how far the ratings lie from the overall mean.
    """
    inner, outer = ("col_idx", "row_idx") if side == "user" else ("row_idx", "col_idx")
    sums = tall.sparse_times(cells, vectors, inner, outer, rank)
    counts = cells.groupBy(F.col(outer).alias("idx")).agg(F.sum("n").alias("n"))
    points = materialize(
        sums.join(counts, "idx").select("idx", F.transform("vec", lambda x: x / F.col("n")).alias("vec")), "points"
    )
    sample = points.orderBy(F.xxhash64("idx")).limit(START_SAMPLE).select("vec").collect()
    far = lambda centre: sum(((F.col("vec")[j] - float(x)) ** 2 for j, x in enumerate(centre)), F.lit(0.0))
    centres = _centres(np.array([r["vec"] for r in sample]), groups, seed)
    nearest = F.array_min(F.array(*[F.struct(far(c).alias("far"), F.lit(g).alias("g")) for g, c in enumerate(centres)]))
    return points.select("idx", nearest["g"].alias("group_no"))


def _means(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Mean rating of each pair of groups, the overall mean where there are no ratings."""
    return np.where(count > 0, total / np.maximum(count, 1), total.sum() / count.sum())


def _sums(cells: DataFrame, side: str, others: DataFrame, groups: int) -> DataFrame:
    """``(idx, n0.., t0..)``: number and sum of each ID's ratings per group of the other side."""
    own, other = ("row_idx", "col_idx") if side == "user" else ("col_idx", "row_idx")
    within = lambda g, c: F.sum(F.when(F.col("other_group") == g, F.col(c)).otherwise(0))
    grouped = others.select(F.col("idx").alias(other), F.col("group_no").alias("other_group"))
    return cells.join(grouped, other).groupBy(F.col(own).alias("idx")).agg(
        *[within(g, "n").alias(f"n{g}") for g in range(groups)], *[within(g, "total").alias(f"t{g}") for g in range(groups)]
    )


def _refit(sums: DataFrame, means: np.ndarray) -> DataFrame:
    """``sums(idx, n0.., t0.., group_no)`` with the group that fits best, whether it has ``moved``, and the ``loss``.

    ``means`` has a line for each group of this side.  An ID keeps its group unless another fits better.  The loss is
    by how much its ratings miss the means, less what no choice of group can change.
    """
    loss = lambda row: sum((float(m) ** 2 * F.col(f"n{g}") - 2 * float(m) * F.col(f"t{g}") for g, m in enumerate(row)), F.lit(0.0))
    options = [
        F.struct(F.round(loss(row), 9).alias("loss"), (F.col("group_no") != g).alias("moved"), F.lit(g).alias("g"))
        for g, row in enumerate(means)
    ]
    best = F.array_min(F.array(*options))
    return sums.withColumns({"loss": best["loss"], "moved": best["moved"], "group_no": best["g"]})


def _summary(fitted: DataFrame, groups: int) -> tuple[dict[int, int], int, np.ndarray, np.ndarray]:
    """Sizes of the groups, IDs that moved, and number and sum of ratings per group and other group."""
    parts = [f"{c}{g}" for c in "nt" for g in range(groups)]
    rows = fitted.groupBy("group_no").agg(F.count("*"), F.count_if("moved"), *[F.sum(c) for c in parts]).collect()
    both = np.zeros((groups, 2 * groups))
    for r in rows:
        both[r[0]] = r[3:]
    return {r[0]: r[1] for r in rows}, sum(r[2] for r in rows), both[:, :groups], both[:, groups:]


def _without_gaps(found: DataFrame, sizes: dict[int, int], groups: int) -> DataFrame:
    """Give each empty group the worst fitting ID of a group that has others."""
    empty, taken = [g for g in range(groups) if g not in sizes], []
    for r in found.orderBy(F.desc("loss"), "idx").limit(2 * groups + 1).collect():
        if len(taken) < len(empty) and sizes[r["group_no"]] > 1:
            sizes[r["group_no"]] -= 1
            taken.append((r["idx"], empty[len(taken)]))
    new = found.sparkSession.createDataFrame(taken, "idx bigint, new int")
    return found.join(F.broadcast(new), "idx", "left").withColumn("group_no", F.coalesce("new", "group_no")).drop("new")


def group_ratings(valid: DataFrame, folder: str, groups: int = GROUPS, rounds: int = 100, seed: int = 42) -> DataFrame:
    """Put users and items into ``groups`` groups each, so that ratings between two groups are alike.

    Returns ``side``, ``id``, ``group_no`` and ``n_ratings``; ``{folder}/pairs`` gets the mean and number of ratings of each
    pair of groups.  Ratings of a pair of IDs all count.  A side has no empty group, unless it has fewer IDs than groups.
    Fails if the groups still change after ``rounds`` rounds.
    """
    spark = valid.sparkSession
    ids = dic.id_dictionary(require_rows(valid, "rating groups"), f"{folder}/ids")
    sizes = {"user": ids.n_users, "item": ids.n_items}
    cells = dic.encode_ratings(valid, ids).groupBy(F.col("user_idx").alias("row_idx"), F.col("item_idx").alias("col_idx"))
    cells = write_and_read(cells.agg(F.count("*").alias("n"), F.sum("rating").alias("total")), f"{folder}/cells")
    found = _start(cells, sizes, groups, folder, seed)

    start = _sums(cells, "user", found["item"], groups).join(found["user"], "idx").withColumn("moved", F.lit(False))
    _, _, count, total = _summary(start, groups)

    older = {}
    for _ in range(rounds):
        changed = 0
        for side in dic.SIDES:
            # counts and means have a line for each group of the side before, so of the other one now
            means = _means(count, total) if not older else _means(count, total).T
            sums = _sums(cells, side, found["item" if side == "user" else "user"], groups)
            path = new_work_folder(spark, "groups")
            fitted = write_and_read(_refit(sums.join(found[side].select("idx", "group_no"), "idx"), means), path)
            members, moved, count, total = _summary(fitted, groups)
            if len(members) < min(groups, sizes[side]):
                fitted = materialize(_without_gaps(fitted, members, groups), "filled")
                _, _, count, total = _summary(fitted, groups)
            found[side], changed = fitted, changed + moved
            if side in older:
                discard(spark, older[side])
            older[side] = path
        if changed <= SETTLED * sum(sizes.values()):
            break
    else:
        raise RuntimeError(f"the groups still change after {rounds} rounds")

    count, means = count.T, _means(count, total).T
    pairs = [(u, i, int(count[u, i]), float(means[u, i])) for u in range(groups) for i in range(groups) if count[u, i]]
    schema = "user_group int, item_group int, n_ratings bigint, mean_rating double"
    spark.createDataFrame(pairs, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/pairs")
    chosen = found["user"].select(F.lit("user").alias("side"), "idx", "group_no").unionByName(
        found["item"].select(F.lit("item").alias("side"), "idx", "group_no")
    )
    return (
        dic.rating_counts(valid)
        .join(ids.table.join(chosen, ["side", "idx"]), ["side", "id"])
        .select("side", "id", "group_no", "n_ratings")
    )


def _start(cells: DataFrame, sizes: dict[str, int], groups: int, folder: str, seed: int) -> dict[str, DataFrame]:
    """First groups of both sides."""
    rank = min(groups, sizes["user"] - 1, sizes["item"] - 1)
    if rank < 1:  # one user or one item has all ratings
        keys = {"user": "row_idx", "item": "col_idx"}
        return {s: cells.select(F.col(k).alias("idx"), F.lit(0).alias("group_no")).distinct() for s, k in keys.items()}
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0]
    off = cells.select("row_idx", "col_idx", (F.col("total") - F.col("n") * mean).alias("value"), "n")
    svd = sv.truncated_svd(off.drop("n"), rank, (sizes["user"], sizes["item"]), f"{folder}/svd")
    others = {"user": svd.v.toDF("idx", "vec"), "item": svd.u.toDF("idx", "vec")}
    return {side: _first_groups(off, others[side], side, rank, groups, seed) for side in dic.SIDES}


def rating_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Five groups of users and five of items by the ratings from 1 to 5 of the ratings table."""
    valid = valid_ratings(read_table(spark, folder, "ratings")).where(F.col("rating").between(1, 5))
    return group_ratings(valid, new_work_folder(spark, "rating-groups"))
