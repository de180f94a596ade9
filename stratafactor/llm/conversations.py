"""Repair of conversation structure: the cheapest edits that make the turns of a dialogue alternate.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn.  Finding the cheapest edits is a search for the lightest derivation (Knuth 1977).  Its items say
"the first i rows are dealt with, and the repaired turns so far end in this state"; one deduction takes
such an item and the next row to the item after it, another inserts a turn.  An item is worth its cost
and, among equal costs, its audit: one letter for each edit.  Both only grow along a derivation, so an
item is final once it is the least on the agenda, and the search ends when its goals are.

A conversation may hold any share of all rows.  Its rows are numbered over many tasks and cut into
segments; each segment is derived on its own, from every state it may start in, and a segment's items are
the steps of the conversation's derivation.  Only the last pass brings the rows of a conversation
together, and it streams them.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafactor.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
SEGMENT_BITS = 10  # a segment has at most 1,024 rows

# What the repaired turns end in: nothing yet, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The turn that can be put behind each state, by inserting one or by changing a row's role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
FAULTS = {"b": "blank", "d": "duplicate"}


def _row_edits(code: str, state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, letter and next state of each edit that the row allows in ``state``."""
    yield DELETE, "D", state
    if code in FAULTS:
        return
    late = TRUNCATED if code.isupper() else 0
    yield REROLE + late, "R", NEXT[state]
    if (state, code.lower()) in KEPT:
        yield late, "K", KEPT[state, code.lower()]


@lru_cache(100_000)
def lightest_repairs(codes: str, entry: int) -> dict[int, tuple[int, str]]:
    """Cost and audit of the lightest repair of some rows for each state they can end in.

    ``codes`` has a letter for each row: b for blank and d for duplicate rows, else the first letter of
    the role (o if it is not s, u or a), as a capital if the text is truncated.
    """
    goals = {entry, USER, ASSISTANT} | ({SYSTEM} if entry == START and "s" in codes.lower() else set())
    agenda, final, found = [(0, "", 0, entry)], set(), {}
    while len(found) < len(goals):
        cost, audit, done, state = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if done == len(codes):
            found[state] = cost, audit
        else:
            for more, letter, after in _row_edits(codes[done], state):
                heapq.heappush(agenda, (cost + more, audit + letter, done + 1, after))
        heapq.heappush(agenda, (cost + INSERT, audit + "I", done, NEXT[state]))
    return found


def _ordered(rows: DataFrame) -> list[Column]:
    """Order of the rows of a conversation: by turn, ties by role and text."""
    return [F.col("turn"), F.col("role"), F.substring("text", 1, 32), F.md5("text")]


def _segments(rows: DataFrame) -> DataFrame:
    """``(conv_id, segment, codes)`` in the order of the rows, without their texts."""
    stripped = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    plain = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = (
        F.when(stripped == "", "b").when(F.substring(stripped, -1, 1).isin(".", "!", "?"), plain).otherwise(F.upper(plain))
    )
    order = [c.alias(f"order{i}") for i, c in enumerate(_ordered(rows))]
    compact = rows.select("conv_id", *order, code.alias("code"))
    keys = ["conv_id", *(f"order{i}" for i in range(len(order)))]
    placed = materialize(
        compact.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()),
        "turns",
    )
    # a row is told by its place, which is unique, so no common text gathers in one task
    new = placed.groupBy("conv_id", "order1", "order3").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    marked = placed.join(new, "place", "left").withColumn(
        "code", F.when(F.col("new") | (F.col("code") == "b"), F.col("code")).otherwise("d")
    )
    return (
        marked.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "code"))).alias("rows"))
        .select("conv_id", "segment", F.array_join(F.transform("rows", lambda r: r["code"]), "").alias("codes"))
    )


_STEP = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])


def _derived(segments: DataFrame) -> DataFrame:
    """Segments with their lightest repairs from every state to every other."""

    def run(batches):
        for batch in batches:
            steps = [
                [
                    {"entry": entry, "exit": end, "cost": cost, "audit": audit}
                    for entry in range(4)
                    for end, (cost, audit) in lightest_repairs(codes, entry).items()
                ]
                for codes in batch.column("codes").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(steps, pa.list_(_STEP))], [*batch.schema.names, "steps"]
            )

    conv = segments.schema["conv_id"].dataType.simpleString()
    return segments.mapInArrow(
        run,
        f"conv_id {conv}, segment long, codes string, "
        "steps array<struct<entry: int, exit: int, cost: long, audit: string>>",
    )


class _Repair:
    """One conversation as it streams past: first its segments, then its rows."""

    def __init__(self):
        self.ends, self.codes = {START: (0, "")}, []
        self.audit, self.at, self.row, self.state = None, 0, 0, START

    def add_segment(self, codes: str, steps: list[dict]) -> None:
        self.codes.append(codes)
        ends = {}
        for step in steps:
            if step["entry"] not in self.ends:
                continue
            cost, audit = self.ends[step["entry"]]
            old = ends.get(step["exit"])
            if old is None or cost + step["cost"] <= old[0]:
                new = cost + step["cost"], audit + step["audit"]
                ends[step["exit"]] = new if old is None else min(old, new)
        self.ends = ends

    def inserted(self) -> Iterator[tuple]:
        """Turns that the audit inserts before the next row."""
        if self.audit is None:
            self.audit = min(self.ends[s] for s in COMPLETE if s in self.ends)[1]
            self.codes = "".join(self.codes)
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            self.state = NEXT[self.state]
            yield None, "insert", None, None, ROLES[self.state], "", INSERT

    def edited(self, turn, role: str, text: str) -> tuple:
        """The next row with its edit, fault and new role."""
        letter, code = self.audit[self.at], self.codes[self.row]
        self.at, self.row = self.at + 1, self.row + 1
        late = code.isupper()
        fault = FAULTS.get(code, "truncated" if late else None)
        if letter == "D":
            return turn, "delete", fault, role, None, text, DELETE
        if letter == "K":
            self.state = KEPT[self.state, code.lower()]
            return turn, "keep", fault, role, role, text, TRUNCATED * late
        self.state = NEXT[self.state]
        return turn, "rerole", fault, role, ROLES[self.state], text, REROLE + TRUNCATED * late


LOG = ("turn", "edit", "fault", "old_role", "role", "text", "cost")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Every row of every conversation with the edit that repairs it, and the turns that are missing.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores all other columns.  The repaired
    conversation has role initials ``(s?(ua)+)?``.  A row can be kept (cost 0), given the role user or
    assistant (2) or deleted (3), and a user or assistant turn without text can be inserted anywhere (2).
    Blank rows and rows that repeat the role and text of an earlier one must be deleted; keeping a text
    that does not end in ``.``, ``!`` or ``?`` costs 1 more.  Of equally cheap repairs, the one whose
    edits' initials (D, I, K, R) come first in the alphabet is taken.

    Returns ``conv_id``, ``turn`` (null if inserted), ``edit``, ``fault`` (blank, duplicate, truncated or
    null; the first that holds), ``old_role``, ``role`` (null if deleted), ``text`` and ``cost``.  The rows
    of a conversation lie together and in order, and stay so until they are shuffled.

    Rows are ordered by turn, those without one first; ties go by role, then by text as far as its first
    32 letters.  A null role is unknown and a null text blank.  Rows without a conv_id are one
    conversation.  An empty table gives an empty result.
    """
    rows = rows.select(
        "conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    conv = rows.schema["conv_id"].dataType.simpleString()
    segments = _derived(_segments(rows))
    stream = segments.withColumn("is_row", F.lit(False)).unionByName(
        rows.withColumn("is_row", F.lit(True)), allowMissingColumns=True
    )
    stream = stream.repartition("conv_id").sortWithinPartitions("conv_id", "is_row", "segment", *_ordered(rows))
    schema = f"conv_id {conv}, turn long, edit string, fault string, old_role string, role string, text string, cost long"

    def run(batches):
        current, repair, arrow = None, None, None
        for batch in batches:
            arrow = arrow or pa.schema(
                [("conv_id", batch.schema.field("conv_id").type), ("turn", pa.int64())]
                + [(c, pa.string()) for c in LOG[1:-1]] + [("cost", pa.int64())]
            )
            out = []
            names = ("conv_id", "is_row", "codes", "steps", "turn", "role", "text")
            for conv_id, is_row, codes, steps, turn, role, text in zip(
                *(batch.column(c).to_pylist() for c in names), strict=True
            ):
                if repair is None or conv_id != current:
                    out += [(current, *r) for r in repair.inserted()] if repair else []
                    current, repair = conv_id, _Repair()
                if is_row:
                    out += [(conv_id, *r) for r in repair.inserted()]
                    out.append((conv_id, *repair.edited(turn, role, text)))
                else:
                    repair.add_segment(codes, steps)
            yield _batch(out, arrow)
        if repair:
            yield _batch([(current, *r) for r in repair.inserted()], arrow)

    def _batch(out, arrow):
        columns = zip(*out, strict=True) if out else [()] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return stream.mapInArrow(run, schema)


class _Report:
    """Counts over one conversation's repaired rows."""

    def __init__(self):
        self.turns, self.first, self.last = 0, None, None
        self.faults, self.illegal, self.cost = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.before, self.audit, self.repaired = None, [], None

    def add(self, turn, edit, fault, old_role, role, text, cost) -> None:
        self.audit.append(edit[0].upper())
        self.cost += cost
        if edit != "insert":
            if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = old_role[:1]
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            if fault:
                self.faults[fault] += 1
        if edit != "delete":
            line = f"{role}:{text}".encode()
            if self.repaired is None:
                self.repaired = hashlib.sha256(line)
            else:
                self.repaired.update(b"\n" + line)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        digest = (self.repaired or hashlib.sha256()).hexdigest()
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), digest


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and what its repair by :func:`repair_conversations` costs.

    One row for each conv_id of ``rows`` and of ``conversations``, which may name some without rows:
    ``gaps`` (turn numbers missing between the first and the last), rows that are ``blank``,
    ``duplicate`` and ``truncated``, ``illegal`` (neighbouring rows whose roles may not follow each
    other), ``cost``, ``audit`` (initials of the edits) and ``repaired_sha256`` of the repaired
    ``role:text`` lines.
    """
    conv = rows.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def run(batches):
        current, report, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv_id, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *LOG)), strict=True):
                if report is None or conv_id != current:
                    done += [(current, *report.row())] if report else []
                    current, report = conv_id, _Report()
                report.add(*row)
            yield _batch(done, kind)
        if report:
            yield _batch([(current, *report.row())], kind)

    def _batch(done, kind):
        kinds = [kind, *[pa.int64()] * len(counts), pa.string(), pa.string()]
        columns = zip(*done, strict=True) if done else [()] * len(kinds)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", *counts, "audit", "repaired_sha256"]
        )

    found = repair_conversations(rows).mapInArrow(
        run, f"conv_id {conv}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string"
    )
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").alias("_known")).distinct()
    nothing = [F.lit(0)] * len(counts) + [F.lit(""), F.sha2(F.lit(""), 256)]
    return every.join(found, F.col("_known").eqNullSafe(F.col("conv_id")), "full").select(
        F.coalesce("conv_id", "_known").alias("conv_id"),
        *(F.coalesce(c, n).alias(c) for c, n in zip((*counts, "audit", "repaired_sha256"), nothing, strict=True)),
    )
