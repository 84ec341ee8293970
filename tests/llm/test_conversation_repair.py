"""Repair of made-up conversations, against a search through all edits and across block borders."""

from __future__ import annotations

import random
import re
from itertools import product

from ledgerforge.llm import conversation_repair, role_grammar
from ledgerforge.llm.conversation_repair import ordered_turns, plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, edits int"
ROLES = ["system", "user", "assistant", "tool", "", None]
TEXTS = ["Yes.", "No!", "Why?  \n", "cut off", " ", "", None, "Ünï."]


def all_edits(roles: list[str], faults: list[int]) -> tuple[int, str]:
    """The cheapest of all edits of up to four turns; more than one insertion never pays there."""
    found = []
    insertions = [None, *product(range(len(roles) + 1), "ua")]
    for edits in product(["D", "K", "Ru", "Ra"], repeat=len(roles)):
        if any(edit != "D" and fault in (1, 2) for edit, fault in zip(edits, faults)):
            continue
        for insertion in insertions:
            steps = [(edit[0], {"D": "", "K": role}.get(edit, edit[-1])) for edit, role in zip(edits, roles)]
            if insertion:
                steps.insert(insertion[0], ("I", insertion[1]))
            if re.fullmatch("(s?(ua)+)?", "".join(role for _, role in steps)):
                cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[letter] for letter, _ in steps)
                cost += 5 * sum(edit != "D" and fault == 3 for edit, fault in zip(edits, faults))
                found.append((cost, "".join(letter for letter, _ in steps)))
    return min(found)


def test_parsing_finds_the_cheapest_of_all_edits():
    draw = random.Random(2)
    for _ in range(400):
        size = draw.randint(0, 4)
        roles, faults = draw.choices("suax", (1, 3, 3, 1), k=size), draw.choices(range(4), (5, 1, 1, 2), k=size)
        tops = role_grammar.with_insertions({role_grammar.START: (0, "")})
        for role, fault in zip(roles, faults):
            tops = role_grammar.after_turn(tops, role, fault)
        assert role_grammar.cheapest(tops) == all_edits(roles, faults), (roles, faults)


def conversations(spark):
    draw = random.Random(6)
    rows = [(draw.choice([None, *range(40)]), draw.choice([None, *range(9)]), draw.choice(ROLES), draw.choice(TEXTS), "x", 1)
            for _ in range(250)]
    rows += [(77, turn, draw.choice(ROLES[:3]), f"{turn}.", "x", 1) for turn in range(300) if turn % 7]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_plan(rows: list[tuple]) -> dict:
    """Faults and repair of one conversation's rows in order, one after the other."""
    seen, faults, roles = set(), [], [role[:1] for _, role, _ in rows]
    for _, role, text in rows:
        faults.append(1 if not text.strip() else 2 if (role, text) in seen else 0 if text.strip()[-1] in ".!?" else 3)
        seen.add((role, text))
    turns = {turn for turn, _, _ in rows if turn is not None}
    tops = role_grammar.with_insertions({role_grammar.START: (0, "")})
    for role, fault in zip(roles, faults):
        tops = role_grammar.after_turn(tops, role, fault)
    cost, edits = role_grammar.cheapest(tops)
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, "blank": faults.count(1),
            "duplicate": faults.count(2), "truncated": faults.count(3), "cost": cost, "edits": edits,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))}


def test_plans_are_the_same_for_any_block_size(spark, monkeypatch):
    rows, frame = conversations(spark)
    expected = {}
    for conv_id in {row[0] for row in rows}:
        own = [(turn, " " if role is None else role, " " if text is None else text)
               for conv, turn, role, text, *_ in rows if conv == conv_id]
        expected[conv_id] = plain_plan(sorted(own, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])))
    turns = ordered_turns(frame)
    for size in (7, 4096):
        monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", size)
        found = {row.conv_id: row.asDict() for row in plan_repairs(turns).drop("first_place").collect()}
        assert {conv_id: row | {"conv_id": None} for conv_id, row in found.items()} == {
            conv_id: row | {"conv_id": None} for conv_id, row in expected.items()}


def test_repaired_conversations_follow_the_grammar(spark):
    rows, frame = conversations(spark)
    turns = ordered_turns(frame)
    plans = plan_repairs(turns)
    found = {}
    for row in repaired_turns(turns, plans).orderBy("conv_id", "position").collect():
        found.setdefault(row.conv_id, []).append(row)
    originals = {(conv, role, text) for conv, _, role, text, *_ in rows}
    for conv_id, own in found.items():
        assert re.fullmatch("s?(ua)+", "".join(row.role[0] for row in own))
        assert [row.position for row in own] == list(range(len(own)))
        for row in own:
            assert row.edit == "I" and row.text == "" or row.edit == "R" and row.text or (conv_id, row.role, row.text) in originals
    kept = {row.conv_id: len(row.edits) - row.edits.count("D") for row in plans.collect()}
    assert {conv_id: len(own) for conv_id, own in found.items()} == {conv_id: size for conv_id, size in kept.items() if size}


def test_no_conversations(spark):
    turns = ordered_turns(spark.createDataFrame([], SCHEMA))
    plans = plan_repairs(turns)
    assert plans.count() == 0 and repaired_turns(turns, plans).count() == 0
