"""Near duplicates by MinHash: banded universal-hash minima, verification, connected components.

1. One scan reduces each document to its number of shingles, an identity of its shingle set and
   one key per band of minima.  Equal sets collapse to the document with the smallest id.
2. Documents that share a band key are candidates.  Bands with the same members count once.
3. Each candidate is first compared with one document of its largest group, and then each component found
   so far with another one in the same way.  That connects most near copies, however many there are, and
   sends each text once or twice.
4. Groups that are not connected then are cut into cells of bounded size, which together hold every pair
   that is not in one component yet.
5. Inside a cell, pairs are compared by their minima, then by their whole shingle sets, unless they are
   already connected; a cell reports each connected document once, never all its pairs.  Pairs whose minima
   are five standard deviations less alike than the wanted similarity are not compared in full.
6. Components of the confirmed links are found by alternating star steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratafactor.llm.components import connected_components
from stratafactor.llm.words import WordHashes, mixed, split_words
from stratafactor.session import materialize, read_table

SHINGLE_WORDS = 5
MINIMA = 128
BANDS, BAND_ROWS = 96, 8
BAND_KEY_BITS = 48  # equal keys of unlike bands cost a comparison, never a wrong link
CELL_ROWS = 256
TEXT_GROUPS = 1 << 22  # bounds the list by which texts without candidates are left out where they are read

_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_BAND_MEMBERS = np.array([_rng.choice(MINIMA, BAND_ROWS, replace=False) for _ in range(BANDS)])
_BAND_FACTORS = _rng.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
_PLACES = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; fewer words make one shingle."""
    if len(words) == 0:
        return words
    size = min(SHINGLE_WORDS, len(words))
    runs = len(words) - size + 1
    sums = np.full(runs, size, np.uint64)
    for k in range(size):
        sums += words[k:k + runs] * _PLACES[k]
    return np.unique(mixed(sums))


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash (a * x + b) mod 2**32 over a set of shingles."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        hashed = _FACTORS[:, None] * values[None, start:start + 1024] + _SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def _band_keys(least: np.ndarray) -> np.ndarray:
    sums = (least[_BAND_MEMBERS].astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    keys = mixed(sums + np.arange(BANDS, dtype=np.uint64)) >> np.uint64(64 - BAND_KEY_BITS)
    return keys.view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, sets, bands = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(hashes.of(split_words(text)))
                sizes.append(len(shingles))
                full = len(shingles) > 0
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if full else None)
                bands.append(_band_keys(minima(shingles)) if full else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, bands array<long>"
    )


def _band_groups(sketches: DataFrame) -> DataFrame:
    """Documents that share a band key, once for all bands with the same members: ``doc_id``, ``band``, ``members``."""
    first = Window.partitionBy("set_id").orderBy("doc_id")
    keys = (
        sketches.where("set_id is not null and doc_id is not null")
        .withColumn("place", F.row_number().over(first))
        .where("place = 1")
        .select("doc_id", F.explode("bands").alias("band"))
    )
    # most keys occur once: only their count is shuffled, and who has them is asked for the others
    repeated = keys.groupBy("band").count().where("count > 1").select("band")
    keys = materialize(keys.join(repeated, "band"), "bands")
    shared = (
        keys.groupBy("band")
        .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
        .groupBy("members", "who")
        .agg(F.min("band").alias("band"))
    )
    return materialize(keys.join(shared.drop("who"), "band"), "groups")


def _of_roots(groups: DataFrame, components: DataFrame) -> DataFrame:
    """``groups`` with each component as its smallest document, less those that are in one component."""
    roots = groups.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        F.coalesce("component", "doc_id").alias("doc_id"), "band"
    ).distinct()
    sizes = roots.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    return roots.join(sizes, "band")


def _parts(rows: Column) -> Column:
    return F.ceil(rows / CELL_ROWS).cast("int")


def _own_part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), parts).cast("int")


def _first_cells(groups: DataFrame) -> DataFrame:
    """Cells that compare each document with the first one of its largest group: ``doc_id``, ``cells``.

    A document lies in one cell, and the first of a group in all cells of the group.
    """
    picked = groups.groupBy("doc_id").agg(F.max_by("band", F.struct("members", "band")).alias("band"))
    heads = picked.groupBy("band").agg(F.min("doc_id").alias("head"), _parts(F.count("*")).alias("parts"), F.count("*").alias("n"))
    every = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: F.xxhash64("band", part))
    own = F.array(F.xxhash64("band", _own_part(F.col("parts"))))
    return picked.join(heads.where("n > 1"), "band").select(
        "doc_id", F.when(F.col("doc_id") == F.col("head"), every).otherwise(own).alias("cells")
    )


def _other_cells(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Cells for all pairs of a group that are not connected yet: ``doc_id``, ``cells``.

    In each group the largest component is left as it is, and its rest meets all members.
    """
    placed = groups.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "band", F.coalesce("component", "doc_id").alias("component")
    )
    unlike = (
        placed.groupBy("band", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("band")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("members"), F.max("n").alias("most"))
        .where("members > most")
        .select("band", "main", _parts(F.col("members")).alias("parts"), _parts(F.col("members") - F.col("most")).alias("rest_parts"))
    )
    parts, rest_parts = F.col("parts"), F.col("rest_parts")
    as_member = F.transform(F.sequence(F.lit(0), rest_parts - 1), lambda r: F.xxhash64("band", r, _own_part(parts)))
    as_rest = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.xxhash64("band", _own_part(rest_parts), p))
    cells = F.when(F.col("component") == F.col("main"), as_member).otherwise(F.array_union(as_member, as_rest))
    return (
        placed.join(unlike, "band")
        .select("doc_id", F.explode(cells).alias("cell"))
        .groupBy("doc_id")
        .agg(F.collect_set("cell").alias("cells"))
    )


def _with_texts(cells: DataFrame, texts: DataFrame) -> DataFrame:
    """``cells`` with the text of each document.

    Most texts have no candidate.  Those whose hash no candidate shares are dropped before the join, so that they are
    not shuffled.
    """
    cells = materialize(cells, "cells")
    group = F.pmod(F.xxhash64("doc_id"), F.lit(TEXT_GROUPS))
    wanted = F.broadcast(cells.select(group.alias("text_group")).distinct())
    return texts.withColumn("text_group", group).join(wanted, "text_group", "left_semi").drop("text_group").join(cells, "doc_id")


def _cell_rows(candidates: DataFrame) -> DataFrame:
    """The minima and whole shingle set of each candidate, once for each of its cells."""
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            ids, texts, cells = (batch.column(c).to_pylist() for c in ("doc_id", "text", "cells"))
            for doc_id, text, own in zip(ids, texts, cells, strict=True):
                shingles = shingle_set(hashes.of(split_words(text)))
                least = minima(shingles)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own, pa.int64()),
                        pa.array([doc_id] * len(own), pa.int64()),
                        pa.array([least.tobytes()] * len(own), pa.binary()),
                        pa.array([shingles.tobytes()] * len(own), pa.binary()),
                    ],
                    ["cell", "doc_id", "least", "shingles"],
                )

    return candidates.mapInArrow(run, "cell long, doc_id long, least binary, shingles binary")


def _links_in_cell(ids: list[int], least: np.ndarray, sets: list[np.ndarray], percent: int):
    """Connect the documents of a cell whose sets are alike: pairs (larger id, smallest id)."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    share = percent / 100
    lowest = share - 5 * (share * (1 - share) / MINIMA) ** 0.5
    for i in range(len(ids) - 1):
        alike = (least[i + 1:] == least[i]).mean(axis=1)
        for j in (np.flatnonzero(alike >= lowest) + i + 1).tolist():
            a, b = find(i), find(j)
            if a == b:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                root[max(a, b)] = min(a, b)
    return [(ids[i], ids[find(i)]) for i in range(len(ids)) if find(i) != i]


def _confirmed_links(cell_rows: DataFrame, percent: int) -> DataFrame:
    def run(batches):
        def links(rows):
            rows.sort(key=lambda r: r[0])
            least = np.array([np.frombuffer(r[1], np.uint32) for r in rows])
            sets = [np.frombuffer(r[2], np.uint64) for r in rows]
            return _links_in_cell([r[0] for r in rows], least, sets, percent)

        cell, rows = None, []
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("cell", "doc_id", "least", "shingles")]
            for key, *row in zip(*columns, strict=True):
                if key != cell:
                    found += links(rows) if len(rows) > 1 else []
                    cell, rows = key, []
                rows.append(row)
            yield _pairs(found)
        yield _pairs(links(rows) if len(rows) > 1 else [])

    def _pairs(found):
        return pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["high", "low"]
        )

    return (
        cell_rows.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(run, "high long, low long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of ``percent``.

    Reads ``doc_id`` and ``text`` and ignores all other columns.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable through links)
    and ``kept`` (whether that is the document itself).  Texts with fewer than five words make
    one shingle; null texts and texts without words have none and are linked with nothing.
    Rows without a doc_id are linked with nothing and kept.

    Candidates are found with probability: 96 bands of 8 out of 128 minima miss a single link
    at a similarity of 0.80 about once in eight thousand, and at 0.85 about once in a million.
    Every reported link is confirmed on the full sets.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(_sketches(ids), "sketches")
    texts = ids.select("doc_id", F.col("text").cast("binary"))
    groups = _band_groups(sketches)
    compare = lambda cells: _confirmed_links(_cell_rows(_with_texts(cells, texts)), percent)
    stars = lambda components: components.where("node != component").toDF("high", "low")
    components = connected_components(compare(_first_cells(groups)))
    roots = compare(_first_cells(_of_roots(groups, components)))
    components = connected_components(stars(components).unionByName(roots))
    others = compare(_other_cells(groups, components))
    components = connected_components(stars(components).unionByName(others))
    sets = (
        sketches.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        .join(components, "node", "left")
        .where("copies > 1 or component is not null")
        .select("set_id", F.coalesce("component", "node").alias("component"))
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(sets, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at a similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
