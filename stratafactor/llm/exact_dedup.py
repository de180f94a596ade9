"""Exact duplicates: find repeated fingerprints by a compressed exchange, then compare bytes.

1. One scan hashes every normalised text.  Each batch of rows (a block) sends its distinct
   48-bit fingerprints to their owners as sorted, Golomb-Rice coded lists: about five bytes a
   document, however long the texts are.
2. Owners answer every block with a bitmap of the fingerprints that other blocks hold too.
3. Only texts of suspects, the rows whose fingerprint repeats, are grouped by their bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.llm.exchange import pack_for_owners, unpack_sorted
from stratafactor.llm.words import lowered
from stratafactor.session import materialize, read_table

FINGERPRINT_BITS = 48
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _fingerprints(docs: DataFrame, owners: int) -> DataFrame:
    """One row per document; the first row of each block also carries the block's lists."""

    def run(batches):
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            digests = [hashlib.sha256(lowered(t)).digest() for t in batch.column("text").to_pylist()]
            marks = np.frombuffer(b"".join(d[:8] for d in digests), "<u8") >> np.uint64(64 - FINGERPRINT_BITS)
            _, parts = pack_for_owners(np.unique(marks), owners, FINGERPRINT_BITS)
            lists = [[{"owner": o, "codes": c} for o, _, _, c in parts]]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_sha256": [d.hex() for d in digests],
                    "mark": marks.astype(np.int64),
                    "block": np.full(len(marks), (task << 32) + number, np.int64),
                    "sent": pa.array(
                        lists + [None] * (len(marks) - 1),
                        pa.list_(pa.struct([("owner", pa.int32()), ("codes", pa.binary())])),
                    ),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run,
        "doc_id long, text_sha256 string, mark long, block long, "
        "sent array<struct<owner: int, codes: binary>>",
    )


def _answer_blocks(lists: pd.DataFrame) -> pd.DataFrame:
    """One owner's work: for each block's list, a bitmap of the fingerprints other blocks sent."""
    keys = [unpack_sorted(c) for c in lists["codes"]]
    _, inverse, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    shared = np.split(counts[inverse] > 1, np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame(
        {
            "block": lists["block"],
            "owner": lists["owner"],
            "shared": [np.packbits(s).tobytes() for s in shared],
        }
    )


def _suspects(owners: int):
    def of_block(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        marks = rows["mark"].to_numpy().astype(np.uint64)
        keys, inverse, counts = np.unique(marks, return_inverse=True, return_counts=True)
        repeated = counts > 1
        order, parts = pack_for_owners(keys, owners, FINGERPRINT_BITS)
        bitmaps = dict(zip(answers["owner"], answers["shared"], strict=True))
        for owner, start, end, _ in parts:
            bits = np.frombuffer(bitmaps[owner], np.uint8)
            repeated[order[start:end]] |= np.unpackbits(bits, count=end - start).astype(bool)
        return rows.loc[repeated[inverse], ["doc_id"]]

    return of_block


def exact_duplicates(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """Group documents whose texts are equal once A-Z are lower-cased; the largest doc_id stays.

    Reads ``doc_id`` and ``text`` and ignores all other columns, whatever their names.  Returns
    one row per input row: ``doc_id``, ``keep_id`` (of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text in UTF-8.  Null texts count as empty
    ones.  Rows that repeat a doc_id and its text count towards the group size and share one
    decision.  Rows without a doc_id are dropped in favour of equal rows that have one, and all
    kept where there is none.  An empty table gives an empty result.

    ``owners`` is the number of fingerprint ranges, by default the shuffle partitions of the
    session, so that it grows with the cluster's setting for the data.
    """
    spark = docs.sparkSession
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(_fingerprints(docs, owners), "fingerprints")
    lists = rows.where(F.col("sent").isNotNull()).select("block", F.inline("sent"))
    answers = lists.groupBy("owner").applyInPandas(
        _answer_blocks, "block long, owner int, shared binary"
    )
    suspects = (
        rows.select("block", "doc_id", "mark")
        .groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(_suspects(owners), "doc_id long")
        .select(F.col("doc_id").alias("suspect"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi"
    )
    groups = (
        texts.groupBy(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER).alias("normal"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("normal", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return rows.select("doc_id", "text_sha256").join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table: which rows to keep, and their groups."""
    return exact_duplicates(read_table(spark, folder, "documents"))
