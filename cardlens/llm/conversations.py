"""Repair the structure of damaged conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn.  Turns may be kept, deleted or given another role, and empty turns
may be inserted.  A generalised LR parser follows all of these edits at once: the tops
of its graph-structured stack are the parser's states, and stacks with equal tops merge
into the one with the smallest (cost, audit), where the audit lists the edits' initials.

An audit is one value, so the edits of a conversation are worked out in one task, from a
few narrow columns.  Texts are never gathered: they stream past the finished audit.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}

# The parser's moves: from a state, over the initial of a turn's role, to the next state.
# A user's and an assistant's turn reduce to an exchange.
SHIFTS = {
    ("start", "s"): "system",
    ("start", "u"): "asked",
    ("system", "u"): "asked",
    ("exchange", "u"): "asked",
    ("asked", "a"): "exchange",
}
ACCEPTING = ("start", "exchange")
SOUND_NEIGHBOURS = ("su", "ua", "au")

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACE = r"\x20\x09-\x0D"
_PLANS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
_TURNS = "conv_id long, position long, role string, text string, edit string"


class Top(NamedTuple):
    """The best stack that ends in one state.

    ``order`` ranks the audits of all tops; ``inserted`` are edits since the last turn.
    """

    cost: int
    order: int
    inserted: str
    edits: tuple | None


def _with_inserts(tops: dict[str, Top]) -> dict[str, Top]:
    """Also the states that inserted turns lead to."""
    tops, grown = dict(tops), list(tops)
    while grown:
        state = grown.pop(0)
        top = tops[state]
        for role in ROLES:
            after = SHIFTS.get((state, role))
            longer = top._replace(cost=top.cost + COSTS[INSERT], inserted=top.inserted + INSERT)
            if after and (after not in tops or longer[:3] < tops[after][:3]):
                tops[after] = longer
                grown.append(after)
    return tops


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Least cost, and the ASCII-least of the audits with that cost, for (role initial, fault) turns."""
    tops = {"start": Top(0, 0, "", None)}
    for initial, fault in turns:
        moves: dict[str, tuple] = {}

        def reach(state: str | None, top: Top, edit: str, cost: int) -> None:
            move = (top.cost + cost, top.order, top.inserted + edit, top.edits)
            if state and (state not in moves or move[:3] < moves[state][:3]):
                moves[state] = move

        for state, top in _with_inserts(tops).items():
            reach(state, top, DELETE, COSTS[DELETE])
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                reach(SHIFTS.get((state, initial)), top, KEEP, COSTS[KEEP] + extra)
                for role in ROLES:
                    reach(SHIFTS.get((state, role)), top, REROLE, COSTS[REROLE] + extra)
        # Every audit now ends with this turn's own edit, so none is the beginning of another.
        ranks = {audit: rank for rank, audit in enumerate(sorted({move[1:3] for move in moves.values()}))}
        tops = {s: Top(cost, ranks[order, edit], "", (edits, edit)) for s, (cost, order, edit, edits) in moves.items()}
    best = min((top for state, top in _with_inserts(tops).items() if state in ACCEPTING), key=lambda top: top[:3])
    parts, edits = [best.inserted], best.edits
    while edits:
        edits, edit = edits
        parts.append(edit)
    return best.cost, "".join(reversed(parts))


def _ordered(turns: DataFrame) -> DataFrame:
    """Whole conversations per task, turn after turn; equal turn numbers by role, then text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "opening", "text_key")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _in_batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Batches of a bounded number of rows and letters."""
    held, letters = [], 0
    for row in rows:
        held.append(row)
        letters += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 4096 or letters > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
            held, letters = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)


def _plan(turns: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, rows in groupby(turns, key=lambda row: row["conv_id"]):
        seen, numbers, found, illegal = set(), set(), [], 0
        for row in rows:
            initial, known = row["role"][:1], (row["role"], row["text_key"])
            fault = BLANK if row["blank"] else DUPLICATE if known in seen else TRUNCATED if row["truncated"] else None
            illegal += bool(found) and found[-1][0] + initial not in SOUND_NEIGHBOURS
            seen.add(known)
            numbers.add(row["turn"])
            found.append((initial, fault))
        numbers.discard(None)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [fault for _, fault in found]
        yield conv_id, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(found)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return _in_batches(_plan(_rows(batches)), names, [pa.int64()] * 7 + [pa.string()])


def _edit(rows: Iterator[dict]) -> Iterator[tuple]:
    """Apply each conversation's audit, which comes before its turns."""
    for conv_id, turns in groupby(rows, key=lambda row: row["conv_id"]):
        audit, position, state = next(turns)["audit"], 0, "start"
        # An odd number of turns begins with the system's.
        for edit in audit:
            turn = next(turns) if edit != INSERT else {"role": None, "text": ""}
            if edit == DELETE:
                continue
            role = turn["role"] if edit == KEEP else ROLES["a" if state == "asked" else "u"]
            state = SHIFTS[state, role[:1]]
            yield conv_id, position, role, turn["text"], edit
            position += 1


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "position", "role", "text", "edit"]
    return _in_batches(_edit(_rows(batches)), names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()])


def _prepared(conversations: DataFrame) -> DataFrame:
    """Turns with nulls as one space, and what their order and their faults depend on."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumns(
        {"opening": F.substring("text", 1, 40), "text_key": F.sha2("text", 256)}
    )


def repair_plans(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation (conv_id, turn, role, text), and the cheapest edits that repair it.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that can't follow each
    other, and ``blank``, ``duplicate`` and ``truncated`` the turns with that first fault:
    no visible character, role and text seen earlier, no full stop, exclamation or
    question mark at the end.  Blank and duplicate turns have to go; a truncated turn that
    stays costs extra.  ``audit`` has one letter per edit: Keep, Rerole, Delete, Insert.
    Roles and texts that are null count as one space.  Turns without a number come first.
    """
    last = F.regexp_extract("text", rf"([^{_SPACE}])[{_SPACE}]*\z", 1)
    facts = _prepared(conversations).withColumns({"blank": last == "", "truncated": ~last.isin(".", "!", "?")})
    return _ordered(facts.drop("text")).mapInArrow(_plans, _PLANS)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plans``: conv_id, position from 0, role, text and the edit that left them.

    Turns of a conversation come one after another, in order and in one partition.
    """
    turns = _prepared(conversations).withColumn("audit", F.lit(None).cast("string"))
    first = plans.select("conv_id", "audit")
    both = turns.unionByName(first, allowMissingColumns=True).repartition("conv_id")
    order = F.asc_nulls_first("turn"), "role", "opening", "text_key"
    return both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *order).select("conv_id", "role", "text", "audit").mapInArrow(_repaired, _TURNS)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row["conv_id"]):
            digest, joint = sha256(), ""
            for turn in turns:
                digest.update(f"{joint}{turn['role']}:{turn['text']}".encode())
                joint = "\n"
            yield conv_id, digest.hexdigest()

    return _in_batches(digests(), ["conv_id", "digest"], [pa.int64(), pa.string()])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Hex SHA-256 of each conversation's ``role:text`` lines, for turns as ``repaired_turns`` returns them."""
    return turns.select("conv_id", "role", "text").mapInArrow(_digest, "conv_id long, digest string")
