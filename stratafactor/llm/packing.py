"""Best-fit packing of tokenised documents into training sequences of fixed length.

1. One scan tokenises the texts and cuts those that are longer than a sequence.
2. Only the number of pieces of each length decides how to fill sequences.  The plan takes
   lengths from the longest down and fills the gap exactly with one, two or three lengths that
   are still available, found through bitmaps of lengths and their sums.  Where nothing fits
   exactly, the longest length that fits goes in, and the rest of the gap is filled the same way.
   One entry of the plan stands for as many equal sequences as the counts allow.
3. Each piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratafactor.llm.words import lowered
from stratafactor.session import materialize, read_table

CAPACITY = 2048
SALTS = 64
TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN = 0


class ChunkIds(dict):
    """Token ids, as little-endian 32-bit bytes, of runs of text between spaces and line feeds.

    The tokenizer must lower-case, must not join tokens across white space, and must set letters
    and other signs apart.  Each distinct run is encoded once while the cache stays under its
    limit, all new runs of a text in one call with a separator between them.
    """

    SEPARATOR = "\x01"

    def __init__(self, tokenizer_file: str, limit: int = 600_000):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.limit = limit
        (self.separator,) = self._ids(self.SEPARATOR)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, chunks: list[str]) -> None:
        plain = [c for c in chunks if self.SEPARATOR not in c]
        ids = self._ids(f" {self.SEPARATOR} ".join(plain))
        ends = np.append(np.flatnonzero(ids == self.separator), len(ids))[: len(plain)] * 4
        coded, start = ids.tobytes(), 0
        for chunk, end in zip(plain, ends.tolist(), strict=True):
            self[chunk] = coded[start:end]
            start = end + 4
        self.update((c, self._ids(c).tobytes()) for c in chunks if self.SEPARATOR in c)

    def __missing__(self, chunk: str) -> bytes:
        """A word with a full stop or comma is put together each time, to keep the cache small."""
        return self[chunk[:-1]] + self[chunk[-1]]

    def encode(self, text: str) -> bytes:
        if "<|" not in text:  # names of special tokens count only as they are written
            text = lowered(text.encode("utf-8")).decode("utf-8")
        chunks = text.replace("\n", " ").split(" ")
        new = self._unknown(chunks)
        if new:
            if len(self) + len(new) > self.limit:
                self.clear()
                self[""] = b""
                new = self._unknown(chunks)
            self._learn(list(new))
        return b"".join(map(self.__getitem__, chunks))

    def _unknown(self, chunks: list[str]) -> set[str]:
        new = {c for c in chunks if c not in self}
        # some capitals turn into a letter and a mark, to which the sign behind would be joined
        ended = {c for c in new if c[-1] in ".," and c[:-1].isalpha() and c[-2].lower()[-1].isalpha()}
        stems = {c[:-1] for c in ended} | ({".", ","} if ended else set())
        return (new - ended) | {c for c in stems if c not in self}


@cache
def _chunk_ids(tokenizer_file: str) -> ChunkIds:
    """One cache for all tasks that a Python worker runs."""
    return ChunkIds(tokenizer_file)


def _pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    def run(batches):
        ids_of = _chunk_ids(tokenizer_file)
        end, width = np.array([END_TOKEN], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = ids_of.encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids), width)):
                    part = ids[start:start + width]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class _Lengths:
    """Pieces left of each length, and bitmaps to find lengths that sum to a gap."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = Counter(counts), capacity
        self.present = sum(1 << n for n in counts)
        self.mirrored = sum(1 << (capacity - n) for n in counts)

    def take(self, length: int, copies: int) -> None:
        self.left[length] -= copies
        if not self.left[length]:
            self.present ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)

    def fits(self, parts: tuple[int, ...], used: Counter) -> bool:
        need = Counter(parts)
        return all(self.left[n] >= k + used[n] for n, k in need.items())

    def _below(self, bits: int, top: int) -> Iterator[int]:
        bits &= (2 << top) - 1 if top > 0 else 0
        while bits:
            highest = bits.bit_length() - 1
            yield highest
            bits ^= 1 << highest

    def _pairs(self, gap: int) -> Iterator[tuple[int, int]]:
        sums = self.present & (self.mirrored >> (self.capacity - gap))
        return ((a, gap - a) for a in self._below(sums, gap - 1) if 2 * a >= gap)

    def exact(self, gap: int, used: Counter) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill the gap exactly, the longest first."""
        if self.present >> gap & 1 and self.fits((gap,), used):
            return (gap,)
        pair = next((p for p in self._pairs(gap) if self.fits(p, used)), None)
        if pair:
            return pair
        for a in self._below(self.present, gap - 2):
            if 3 * a < gap:
                return None
            triple = next(((a, *p) for p in self._pairs(gap - a) if p[0] <= a and self.fits((a, *p), used)), None)
            if triple:
                return triple
        return None

    def longest(self, gap: int, used: Counter) -> int | None:
        return next((n for n in self._below(self.present, gap) if self.fits((n,), used)), None)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """How to fill sequences from ``counts`` pieces of each length: (copies, lengths) entries."""
    lengths, plan = _Lengths(counts, capacity), []
    while lengths.present:
        first = lengths.present.bit_length() - 1
        parts, used, gap = [first], Counter([first]), capacity - first
        while gap:
            rest = lengths.exact(gap, used)
            if rest is None:
                longest = lengths.longest(gap, used)
                if longest is None:
                    break
                rest = (longest,)
            parts += rest
            used.update(rest)
            gap -= sum(rest)
        copies = min(lengths.left[n] // k for n, k in used.items())
        for n, k in used.items():
            lengths.take(n, k * copies)
        plan.append((copies, parts))
    return plan


def _places(plan: list[tuple[int, list[int]]]):
    """The plan by length: for each range of ranks its first sequence and the offset there."""
    rows, taken, sequence = [], Counter(), 0
    for copies, parts in plan:
        offset = 0
        for n in parts:
            rows.append((n << 44 | taken[n], sequence, offset))
            taken[n] += copies
            offset += n
        sequence += copies
    return [np.array(c, np.int64) for c in zip(*sorted(rows), strict=True)] if rows else [np.empty(0, np.int64)] * 3


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack tokenised documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    Reads ``doc_id`` and ``text`` and ignores all other columns.  Each document is its token ids
    and one end token, id 0; null texts count as empty and are the end token alone.  Documents
    longer than a sequence are cut, all others stay whole.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` in the sequence.  Repeated rows are packed as often as they
    occur.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS)).cast("int")
    pieces = materialize(_pieces(docs, tokenizer_file, capacity).withColumn("salt", salt), "pieces")
    parts = pieces.groupBy("length", "salt").agg(F.count("*").alias("rows"))
    counts = {r[0]: r[1] for r in parts.groupBy("length").agg(F.sum("rows")).collect()}
    ranges, sequences, offsets = _places(plan_sequences(counts, capacity))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            key = (frame["length"].to_numpy() << 44) | frame.pop("rank").to_numpy()
            at = np.searchsorted(ranges, key, side="right") - 1
            yield frame.assign(sequence_id=sequences[at] + key - ranges[at], offset=offsets[at])

    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("length", "salt", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    # at most capacity * SALTS rows of three numbers, whatever the number of documents
    ranked = pieces.join(F.broadcast(starts), ["length", "salt"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.row_number().over(own) - 1).alias("rank")
    )
    return ranked.mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def default_tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer_file())
