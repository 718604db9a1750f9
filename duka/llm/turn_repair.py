"""Find faults in conversations and repair them at the least cost, by weighted interval parsing.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  Turns may be kept, given another role or deleted, and empty ones may be
inserted.  The repair grammar is in Chomsky normal form: a symbol ``p-q`` stands for the
turns that lead from state p to state q, and its rules are ``p-q -> p-r r-q``.  For every
span of turns, a cell holds the least (cost, edits) of each symbol.  Inserted turns belong
to no span, so the cells take in what insertions alone can derive (their closure).

Spans are combined bottom-up: single turns, then neighbours into spans twice as long.
Because a symbol names the states at both ends, every split of a span finds the same
minimum, so one split is enough.  For the same reason a very long conversation can be cut
into blocks that are parsed apart and combined later, in as many rounds as the logarithm
of its length; no task ever holds more than one block of turns.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duka.operators.durable import freeze
from duka.operators.ranking import global_row_number

_BLOCK = 256  # turns, or cells, that one step combines
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # states: nothing yet, or the role of the last turn
_AFTER = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_SOUND = (_START, _ASSISTANT)  # states that a conversation may end in
_REROLE, _DELETE, _INSERT, _TRUNCATED = 3, 4, 3, 3
_STEPS = "array<struct<at:bigint,edit:string,role:string>>"
_MUST_GO = "x"
_TEXT = r"[^\x20\x09-\x0D]"

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(options) -> Cell:
    cell: Cell = {}
    for symbol, found in options:
        if symbol not in cell or found < cell[symbol]:
            cell[symbol] = found
    return cell


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return _least(
        ((p, q), (a + b, x + y)) for (p, r), (a, x) in left.items() for (r2, q), (b, y) in right.items() if r == r2
    )


def _insertions() -> Cell:
    """What insertions alone derive, none included."""
    nothing = [((p, p), (0, "")) for p in range(4)]
    once = [((p, q), (_INSERT, "I")) for role in "ua" for p, q in _AFTER[role].items()]
    cell = _least(nothing + once)
    while (more := _joined(cell, cell)) != cell:
        cell = more
    return cell


_INSERTED = _insertions()


@lru_cache(maxsize=None)
def _turn_cell(code: str) -> Cell:
    """The cell of one turn and what is inserted before it.

    ``code`` is the role's initial, in upper case if the text is cut off, or ``x``.
    """
    options = [((p, p), (_DELETE, "D")) for p in range(4)]
    if code != _MUST_GO:
        extra = _TRUNCATED if code.isupper() else 0
        options += [((p, q), (extra, "K")) for p, q in _AFTER.get(code.lower(), {}).items()]
        options += [((p, q), (extra + _REROLE, "R")) for role in "ua" for p, q in _AFTER[role].items()]
    return _joined(_INSERTED, _least(options))


def _combined(cells: list[Cell]) -> Cell:
    """Combine neighbouring spans until one is left."""
    while len(cells) > 1:
        pairs = [_joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0]


@lru_cache(maxsize=20_000)
def _word_cell(word: str) -> Cell:
    return _combined([*map(_turn_cell, word)])


def cheapest_edits(word: str) -> tuple[int, str]:
    """(cost, edits) of a whole conversation given as turn codes: K, R, D and I in order, the first in ASCII order on ties."""
    return _whole(_word_cell(word) if word else {(p, p): (0, "") for p in range(4)})


def _whole(cell: Cell) -> tuple[int, str]:
    closed = _joined(cell, _INSERTED)
    return min(closed[_START, q] for q in _SOUND if (_START, q) in closed)


def _write(cell: Cell) -> str:
    """A cell as text, to keep it in a column: states, cost and edits of each symbol."""
    return " ".join(f"{p},{q},{cost},{edits}" for (p, q), (cost, edits) in cell.items())


def _read(text: str) -> Cell:
    found = (symbol.split(",") for symbol in text.split(" "))
    return {(int(p), int(q)): (int(cost), edits) for p, q, cost, edits in found}


def _parse(words: pd.Series) -> pd.Series:
    return words.map(lambda word: _write(_word_cell(word)))


def _combine(spans: pd.Series) -> pd.Series:
    return spans.map(lambda cells: _write(_combined([*map(_read, cells)])))


def _choose(cells: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_whole(_read(cell)) for cell in cells], columns=["cost", "edits"])


def _steps(edits: pd.Series) -> pd.Series:
    """Where each edit applies, counting turns from 0, and the role that the turn then has (null if deleted)."""

    def of(edits: str) -> list[dict]:
        roles = iter(["system"] * ((len(edits) - edits.count("D")) % 2) + ["user", "assistant"] * (len(edits) // 2 + 1))
        steps, at = [], 0
        for edit in edits:
            steps.append({"at": None if edit == "I" else at, "edit": edit, "role": None if edit == "D" else next(roles)})
            at += edit != "I"
        return steps

    return edits.map(of)


def _fault(first: Column) -> Column:
    """The first fault of a turn; ``first`` tells whether no earlier turn has its role and text."""
    text = F.col("text")
    return (
        F.when(~text.rlike(_TEXT), "blank")
        .when(~first, "duplicate")
        .when(~text.rlike(rf"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def mark_faults(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    Returns ``conv``, group, at, turn, role, text, fault.  group is a number of the
    conversation and at counts its turns from 0, by ``turn`` (nulls first), then role and
    text.  A fault is ``blank`` (nothing but white space), ``duplicate`` (an earlier turn has
    the same role and text), ``truncated`` (doesn't end in ``.``, ``!`` or ``?``) or null.
    A null role or text counts as one space.  Turns with a null ``conv`` form one
    conversation.  Other columns are dropped.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(conv).alias("_conv"), F.col(turn).alias("turn"), F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text")
    )
    order = [F.col(c).asc_nulls_first() for c in ("_conv", "turn", "role", "text")]
    rows = global_row_number(rows, order, "_row")
    begins = rows.groupBy(F.col("_conv").alias("_id")).agg(F.min("_row").alias("group"))
    rows = rows.join(begins, F.col("_conv").eqNullSafe(F.col("_id"))).withColumn("at", F.col("_row") - F.col("group")).drop("_id", "_row")
    firsts = rows.groupBy("group", "role", "text").agg(F.min("at").alias("_first"))
    found = rows.join(firsts, ["group", "role", "text"]).withColumn("fault", _fault(F.col("at") == F.col("_first")))
    return found.select(F.col("_conv").alias(conv), "group", "at", "turn", "role", "text", "fault")


def plan_repairs(marked: DataFrame) -> DataFrame:
    """group, cost, edits: the cheapest way to make each conversation of ``mark_faults`` sound.

    Edits are K (keep, free), R (make it a user or assistant turn, 3), D (delete, 4) and I
    (insert an empty user or assistant turn, 3), in order.  Blank and duplicate turns must
    be deleted, and a truncated one that stays costs 3 more.  Of equally cheap edits, the
    first in ASCII order is taken.
    """
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*_AFTER), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    block = F.floor(F.col("at") / _BLOCK).alias("block")
    words = marked.groupBy("group", block).agg(F.sort_array(F.collect_list(F.struct("at", code.alias("code")))).alias("turns"))
    cells = words.select("group", "block", F.pandas_udf(_parse, "string")(F.array_join("turns.code", "")).alias("cell"))
    longest = marked.agg(F.max("at")).first()[0] or 0
    while longest >= _BLOCK:
        longest //= _BLOCK
        spans = cells.groupBy("group", F.floor(F.col("block") / _BLOCK).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("block", "cell"))).alias("spans")
        )
        cells = spans.select("group", "block", F.pandas_udf(_combine, "string")("spans.cell").alias("cell"))
    return cells.select("group", F.pandas_udf(_choose, "cost bigint, edits string")("cell").alias("best")).select("group", "best.*")


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: group, position, edit, turn, role, text.

    position orders them and has gaps where turns were deleted.  Inserted turns have no
    ``turn`` and an empty text.
    """
    steps = plans.select("group", F.posexplode(F.pandas_udf(_steps, _STEPS)("edits")).alias("position", "step")).select("group", "position", "step.*")
    texts = marked.select("group", "at", "turn", "text")
    kept = steps.filter("edit <> 'D'").join(texts, ["group", "at"], "left")
    return kept.select("group", "position", "edit", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame, conv: str = "conv_id", **columns: str) -> DataFrame:
    """Sound conversations from ``turns``: ``conv``, position, edit, turn, role, text.

    See ``mark_faults`` for odd input and ``plan_repairs`` for the edits.  A conversation
    that can only be repaired by deleting all its turns has no rows.
    """
    marked = freeze(mark_faults(turns, conv, **columns), "marked-turns")
    names = marked.filter("at = 0").select(conv, "group")
    return apply_repairs(marked, plan_repairs(marked)).join(names, "group").select(conv, "position", "edit", "turn", "role", "text")


def repair_report(turns: DataFrame, conv: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation: what was wrong with it and how it was repaired.

    gaps counts missing turn numbers between the first and last, illegal the neighbouring
    turns whose roles may not follow each other, blank, duplicate and truncated the
    faults.  cost and audit are those of the repair, and repaired_sha256 is the digest of
    the repaired ``role:text`` lines.
    """
    marked = freeze(mark_faults(turns, conv, **columns), "marked-turns")
    plans = freeze(plan_repairs(marked), "repair-plans")
    follows = marked.select("group", (F.col("at") + 1).alias("at"), F.substring("role", 1, 1).alias("before"))
    pair = F.concat("before", F.substring("role", 1, 1))
    faults = marked.join(follows, ["group", "at"], "left").groupBy("group").agg(
        F.first(conv).alias(conv),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("before").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
    )
    lines = F.transform(F.sort_array(F.collect_list(F.struct("position", "role", "text"))), lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    repaired = apply_repairs(marked, plans).groupBy("group").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("_digest"))
    return faults.join(plans, "group").join(repaired, "group", "left").select(
        conv, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"),
        F.coalesce("_digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
