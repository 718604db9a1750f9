"""Conversation repair against trying every sequence of edits.  All turns are made up."""

from __future__ import annotations

import re
from itertools import product

import pytest

from duka.llm.turn_repair import cheapest_edits, mark_faults, plan_repairs, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def by_trying_all(word: str) -> tuple[int, str]:
    """Least (cost, edits) among all sequences with at most two insertions at each place."""
    turns = []
    for code in word:
        extra = 3 if code.isupper() else 0
        ways = [("D", 4, "")]
        if code != "x":
            ways += [("K", extra, code.lower()), ("R", 3 + extra, "u"), ("R", 3 + extra, "a")]
        turns.append(ways)
    insertions = [("I" * len(r), 3 * len(r), r) for n in range(3) for r in map("".join, product("ua", repeat=n))]
    slots = [insertions]
    for ways in turns:
        slots += [ways, insertions]
    found = []
    for choice in product(*slots):
        edits, costs, roles = zip(*choice)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            found.append((sum(costs), "".join(edits)))
    return min(found)


@pytest.mark.parametrize("length", [0, 1, 2])
def test_edits_are_the_cheapest(length):
    for word in map("".join, product("suaoSUAx", repeat=length)):
        assert cheapest_edits(word) == by_trying_all(word), word


@pytest.mark.parametrize("word", ["uua", "sxa", "aas", "UAu", "ssu", "oUx"])
def test_edits_of_three_turns(word):
    assert cheapest_edits(word) == by_trying_all(word)


def test_long_conversations_are_parsed_in_blocks(spark):
    turns = [(7, i, "user" if i % 3 else "assistant", f"text {i}.") for i in range(700)]
    plan = plan_repairs(mark_faults(spark.createDataFrame(turns, SCHEMA))).collect()
    word = "".join("u" if i % 3 else "a" for i in range(700))
    assert [(r.cost, r.edits) for r in plan] == [cheapest_edits(word)]


def test_report_of_a_damaged_conversation(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 3, "user", "Anyone there"), (1, 5, "assistant", " \n"),
        (2, None, None, None), (None, 4, "user", "Hi."), (None, None, "tool", "ok."),
    ]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (4 + 4 + 3 + 3, "KKDRD")
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 4, "D")
    assert (got[None].illegal, got[None].cost, got[None].audit) == (1, 6, "RR")


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello?"), (1, 1, "user", "Are you there?"), (1, 2, "assistant", "Yes."), (2, 0, "user", "")]
    with_more = spark.createDataFrame([(*r, 9, 9) for r in rows], SCHEMA + ", position int, `group` int")
    got = repair_conversations(with_more).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.edit, r.turn, r.role, r.text) for r in got] == [
        (1, "K", 0, "user", "Hello?"), (1, "I", None, "assistant", ""), (1, "K", 1, "user", "Are you there?"), (1, "K", 2, "assistant", "Yes.")
    ]


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == 0
    assert repair_conversations(empty).count() == 0
