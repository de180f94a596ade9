"""Benchmark decontamination: find passages of test items in training texts.

Training texts are read in shards of a few hundred thousand words.  Each shard gets an FM-index over the
words that occur in test phrases; all other words are breaks, since no phrase runs across them, and a
stretch between breaks that is shorter than the shortest phrase is not indexed.  All phrases are searched
backwards in the index at once, their places are looked up, and overlapping matches are merged into spans.

Texts are never shuffled, so a passage that very many documents share costs no task more than its shard.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.llm.full_text import BREAK, FullTextIndex
from stratafactor.session import materialize, read_table

WINDOW = 10
SHARD_WORDS = 500_000
# UTF-8 bytes of test items that are searched in one pass over the documents.
PASS_BYTES = 32_000_000

# Digits, letters a-z and all bytes of other scripts are kept, A-Z are lowered, the rest are gaps.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_SPAN = pa.struct([(c, pa.int64()) for c in ("word", "words", "start", "length")])
SPANS, ITEMS = "array<struct<word: long, words: long, start: long, length: long>>", "array<string>"


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    return (text or b"").translate(_WORD_BYTES).split()


class Phrases:
    """The distinct windows of some test items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items = sorted({i for i, _ in items})
        place = {item: n for n, item in enumerate(self.items)}
        found: dict[tuple, set] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[start : start + window]), set()).add(place[item])
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.words = np.array([p + (BREAK,) * (window - len(p)) for p in found], np.int64).reshape(-1, window)
        # items of phrase p: owner[ends[p] : ends[p + 1]]
        self.ends = np.cumsum([0, *(len(owners) for owners in found.values())])
        self.owner = np.array([o for owners in found.values() for o in sorted(owners)], np.int64)


def _stretches(shard: np.ndarray, shortest: int) -> np.ndarray:
    """Places of the words to index: stretches of at least ``shortest`` words, with the break behind each."""
    breaks = np.flatnonzero(shard == BREAK)
    lengths = np.diff(breaks, prepend=-1) - 1
    long_enough = np.repeat(lengths >= shortest, lengths + 1)
    return np.flatnonzero(long_enough)


def _search(shard: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words of a shard are part of a match, and each match's place and phrase."""
    hit, nothing = np.zeros(len(shard), bool), np.zeros(0, np.int64)
    places = _stretches(shard, phrases.lengths.min(initial=WINDOW)) if len(phrases.words) else nothing
    if not len(places):
        return hit, nothing, nothing
    index = FullTextIndex(shard[places], len(phrases.numbers))
    phrase, at = index.find(phrases.words, phrases.lengths)
    start = places[at]
    edges = np.bincount(start, minlength=len(shard) + 1) - np.bincount(start + phrases.lengths[phrase], minlength=len(shard) + 1)
    return np.cumsum(edges[:-1]) > 0, start, phrase


def _spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words, by word and by character of the text."""
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    words = [m.span() for m in _WORD.finditer(text.decode(errors="replace"))]
    return [
        {"word": a, "words": b - a, "start": words[a][0], "length": words[b - 1][1] - words[a][0]}
        for a, b in edges.tolist()
    ]


def _shard_rows(rows: list[tuple], numbers: list[np.ndarray], phrases: Phrases) -> list[tuple]:
    """Number of words, spans and items of each row ``(text, spans, items)`` of a shard.

    What the row comes with, from other test items, is joined with what is found.
    """
    ends = np.cumsum([len(n) for n in numbers])
    hit, start, phrase = _search(np.concatenate(numbers), phrases)
    match = np.unique(np.searchsorted(ends, start, side="right") * len(phrases.ends) + phrase)
    document, phrase = np.divmod(match, len(phrases.ends))
    owners: dict[int, set] = {}
    for d, p in zip(document.tolist(), phrase.tolist(), strict=True):
        owners.setdefault(d, set()).update(phrases.owner[phrases.ends[p] : phrases.ends[p + 1]].tolist())
    found = []
    for d, ((text, spans, items), own, end) in enumerate(zip(rows, numbers, ends.tolist(), strict=True)):
        if d in owners:
            words = hit[end - len(own) : end - 1]
            for span in spans:
                words[span["word"] : span["word"] + span["words"]] = True
            spans, items = _spans(text, words), sorted({*items, *(phrases.items[i] for i in owners[d])})
        found.append((len(own) - 1, spans, items))
    return found


def _one_pass(docs: DataFrame, phrases: Phrases, shard_words: int, keep_text: bool) -> DataFrame:
    """``docs`` with what one group of test items adds to their spans and items."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    kept = ["doc_id", "text"] if keep_text else ["doc_id"]

    def run(batches):
        known = shared.value
        for batch in batches:
            rows, found = zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "items")), strict=True), []
            shard, numbers, size = [], [], 0
            for row in rows:
                words = split_words(row[0])
                # one more place stays a break, so that no match runs into the next text
                own = np.zeros(len(words) + 1, np.int64)
                own[:-1] = np.fromiter(map(known.numbers.get, words, repeat(BREAK)), np.int64, len(words))
                shard.append(row)
                numbers.append(own)
                size += len(own)
                if size >= shard_words:
                    found += _shard_rows(shard, numbers, known)
                    shard, numbers, size = [], [], 0
            found += _shard_rows(shard, numbers, known) if shard else []
            columns = zip(*found, strict=True) if found else ((), (), ())
            types = (pa.int64(), pa.list_(_SPAN), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                [*kept, "n_words", "spans", "items"],
            )

    return docs.select("doc_id", "text", "spans", "items").mapInArrow(
        run, f"doc_id long, {'text binary, ' if keep_text else ''}n_words long, spans {SPANS}, items {ITEMS}"
    )


def contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Where documents hold ``window`` consecutive words of a test item, or the whole of a shorter one.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``, and ignores all
    other columns.  Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
    Returns one row per document: ``doc_id``, ``n_words``, ``spans`` and ``items``, the sorted ids of the
    items it holds passages of.  A span is a run of words that belong to any passage: its first ``word``
    (from 0) and number of ``words``, and its ``start`` (from 0) and ``length`` in characters of the text.

    Null and empty texts have no words.  Repeated documents and items are treated alike, whatever their
    ids, and an item without an id is listed as an empty one.  Empty tables give documents without spans
    or no rows.  A text longer than a shard is a shard of its own.

    Test items beyond ``pass_bytes`` are searched in several passes, so that each task holds one group.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("binary").alias("text")
    )
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // pass_bytes)
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
        F.array().cast(SPANS).alias("spans"), F.array().cast(ITEMS).alias("items"),
    )
    for number in range(passes):
        group = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        phrases = Phrases([(r["item_id"], r["text"]) for r in group.collect()], window)
        last = number == passes - 1
        found = _one_pass(found, phrases, shard_words, keep_text=not last)
        if not last:
            found = materialize(found, "spans")
    return found


def without_spans(text: str, spans: str = "spans"):
    """Column expression: the text less its spans, as :func:`contaminated_spans` gives them."""
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["start"] + s["length"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text).cast("long")))
    rest = F.zip_with(begins, ends, lambda a, b: F.substring(F.col(text), (a + 1).cast("int"), (b - a).cast("int")))
    return F.array_join(rest, "")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table, ten words or more.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside passages), ``n_items``,
    ``items_sha256`` of the sorted item ids, joined by commas, and ``contaminated``.
    """
    found = contaminated_spans(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
