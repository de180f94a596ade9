"""Conversation repair against a search through all edits.  All dialogues here are made up for the tests."""

import hashlib
import random
import re

import pytest

from stratafactor.llm import conversations
from stratafactor.llm.conversations import repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string, edit string"
SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(codes, spent=0, audit="", roles="", limit=None):
    """Every (cost, audit) that makes the roles alternate and costs no more than deleting all rows."""
    limit = 3 * len(codes) if limit is None else limit
    if spent > limit or not re.fullmatch(r"s?(ua)*u?", roles):
        return
    if not codes and SOUND.fullmatch(roles):
        yield spent, audit
    for role in "ua":
        yield from all_repairs(codes, spent + 2, audit + "I", roles + role, limit)
    if codes:
        code, rest = codes[0], codes[1:]
        yield from all_repairs(rest, spent + 3, audit + "D", roles, limit)
        if code not in "bd":
            late = int(code.isupper())
            yield from all_repairs(rest, spent + late, audit + "K", roles + code.lower(), limit)
            for role in "ua":
                yield from all_repairs(rest, spent + 2 + late, audit + "R", roles + role, limit)


def cheapest(codes):
    ends = conversations.lightest_repairs(codes, conversations.START)
    return min(ends[s] for s in conversations.COMPLETE if s in ends)


def test_lightest_repair_is_the_cheapest_of_all():
    draw = random.Random(4)
    for _ in range(250):
        codes = "".join(draw.choices("suaoSUAObd", k=draw.randrange(5)))
        assert cheapest(codes) == min(all_repairs(codes)), codes


TALK = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"), (1, 5, "user", "And then"),
    (2, 3, "assistant", "Yes."), (2, 3, "assistant", "Yes."), (2, 4, "user", " \n"), (2, None, None, "Who?"),
    (3, 0, "user", None),
]


@pytest.mark.parametrize("bits", [0, 1, 10])
def test_report_of_odd_rows(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "SEGMENT_BITS", bits)
    rows = spark.createDataFrame([(*r, "x") for r in TALK], TURNS).repartition(3)
    known = spark.createDataFrame([(1, None), (2, None), (4, None)], "conv_id long, role string")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(rows, known).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (2, 0, 0, 1, 0, 3, "KKKD", digest("system:Be kind.", "user:Hello?", "assistant:Hello!")),
        2: (0, 1, 1, 0, 2, 8, "RKDD", digest("user:Who?", "assistant:Yes.")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
    }


def test_segments_do_not_change_the_repair(spark, monkeypatch):
    draw = random.Random(9)
    rows = [
        (draw.choice([1, 2, 3, None]), draw.randrange(200), draw.choice(["system", "user", "assistant", "tool"]), draw.choice("abcdefgh") * draw.randrange(4) + draw.choice(["", ".", "? "]), None)
        for _ in range(300)
    ]
    table = spark.createDataFrame(rows, TURNS)
    whole = sorted(map(str, repair_report(table).collect()))
    monkeypatch.setattr(conversations, "SEGMENT_BITS", 2)
    assert sorted(map(str, repair_report(table).collect())) == whole and len(whole) == 4


def test_edits_give_sound_conversations(spark):
    rows = spark.createDataFrame([(*r, "x") for r in TALK], TURNS)
    edited = repair_conversations(rows).collect()
    assert len([r for r in edited if r.edit != "insert"]) == len(TALK)
    for conv_id in (1, 2, 3):
        assert SOUND.fullmatch("".join(r.role[0] for r in edited if r.conv_id == conv_id and r.role))
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
