"""Conversation repair, against a search over all edits; every turn here is made up for the test."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlens.llm.conversations import cheapest_edits, conversation_digests, repair_plans, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit int, position string"


def _all_repairs(turns):
    """(cost, audit) of every way to edit up to three turns with up to two inserts at a place."""
    inserts = ["", "u", "a", "ua", "au"]
    for gaps in product(inserts, repeat=len(turns) + 1):
        for edits in product("KuaD", repeat=len(turns)):
            roles, audit, cost = gaps[0], "I" * len(gaps[0]), 3 * len(gaps[0])
            for (initial, fault), edit, gap in zip(turns, edits, gaps[1:]):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"D": 4, "K": 0}.get(edit, 3) + 3 * (edit != "D" and fault == "truncated") + 3 * len(gap)
                audit += (edit if edit in "DK" else "R") + "I" * len(gap)
                roles += {"D": "", "K": initial}.get(edit, edit) + gap
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    yield cost, audit


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("sua "), st.sampled_from([None, None, "blank", "duplicate", "truncated"])), max_size=3))
def test_edits_are_the_cheapest(turns):
    assert cheapest_edits(turns) == min(_all_repairs(turns))


def _repair(spark, rows):
    turns = spark.createDataFrame([(*row, 1, "extra") for row in rows], SCHEMA)
    plans = repair_plans(turns)
    fixed = repaired_turns(turns, plans)
    texts = {}
    for r in fixed.orderBy("conv_id", "position").collect():
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"], r["edit"]))
    digests = {r["conv_id"]: r["digest"] for r in conversation_digests(fixed).collect()}
    for conv_id, kept in texts.items():
        assert digests[conv_id] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t, _ in kept).encode()).hexdigest()
    return {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}, texts


def test_faults_are_counted_and_repaired(spark):
    long_text = "word " * 50_000 + "end."
    plans, texts = _repair(
        spark,
        [
            (1, 0, "system", "Be kind."),
            (1, 1, "user", "Hello?"),
            (1, 1, "user", "Hello?"),
            (1, 4, "assistant", long_text),
            (2, 0, "assistant", "Fine."),
            (3, None, None, None),
            (4, 7, "user", "Why"),
            (4, 8, "user", "Because. \n"),
            (5, None, "user", "First."),
            (5, 3, "assistant", "Second!"),
        ],
    )
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert plans[1] == (2, 0, 1, 0, 1, 4, "KKDK")
    assert texts[1] == [("system", "Be kind.", "K"), ("user", "Hello?", "K"), ("assistant", long_text, "K")]
    assert plans[2] == (0, 0, 0, 0, 0, 3, "IK")
    assert texts[2] == [("user", "", "I"), ("assistant", "Fine.", "K")]
    assert plans[3] == (0, 1, 0, 0, 0, 4, "D") and 3 not in texts
    assert plans[4] == (0, 0, 0, 1, 1, 6, "KR")
    assert texts[4] == [("user", "Why", "K"), ("assistant", "Because. \n", "R")]
    assert plans[5] == (0, 0, 0, 0, 0, 0, "KK")


@pytest.mark.parametrize("rows", [[]])
def test_no_turns_have_no_plan(spark, rows):
    assert _repair(spark, rows) == ({}, {})
