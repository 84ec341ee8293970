"""Cheapest repair of a sequence of turns to the role grammar, by generalised LR parsing.

    conversation -> (nothing) | turns | system turns
    turns        -> pair | turns pair
    pair         -> user assistant

Parse stacks share their lower parts, so that together they form a graph. Each turn may be kept,
given another role or deleted, and turns may be inserted anywhere; every choice moves a stack on.
Stacks that become equal merge into the one with the lowest cost, then the least list of edits.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = 0, 1, 2, 3

#: LR table: states after shifting the initial of a role (s, u, a), what complete rules leave, and where that leads.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (5, "u"): 2, (2, "a"): 6}
REDUCE = {4: (1, "turns"), 6: (2, "pair"), 7: (2, "turns")}
GOTO = {(0, "turns"): 3, (1, "turns"): 5, (0, "pair"): 4, (1, "pair"): 4, (3, "pair"): 7, (5, "pair"): 7}
ACCEPTING = {0, 3, 5}


class Stack(NamedTuple):
    state: int
    below: Stack | None


START = Stack(0, None)
#: The cheapest way to each stack: its cost and its edits, one letter each.
Tops = dict[Stack, tuple[int, str]]


@cache
def advance(stack: Stack, initial: str) -> Stack | None:
    """The stack after a turn of that role, with all complete rules reduced; None where the grammar forbids it."""
    state = SHIFT.get((stack.state, initial))
    if state is None:
        return None
    stack = Stack(state, stack)
    while stack.state in REDUCE:
        length, rule = REDUCE[stack.state]
        for _ in range(length):
            stack = stack.below
        stack = Stack(GOTO[stack.state, rule], stack)
    return stack


def reachable_stacks() -> list[Stack]:
    """Every stack that can occur; the grammar keeps them to a few."""
    found = [START]
    for stack in found:
        found += [after for initial in "sua" if (after := advance(stack, initial)) and after not in found]
    return found


def _offer(tops: Tops, stack: Stack | None, way: tuple[int, str]) -> bool:
    if stack is None or stack in tops and tops[stack] <= way:
        return False
    tops[stack] = way
    return True


def with_insertions(tops: Tops) -> Tops:
    """``tops`` and all that inserted turns lead to from there."""
    waiting = list(tops)
    for stack in waiting:
        cost, edits = tops[stack]
        waiting += [after for initial in "ua"
                    if _offer(tops, after := advance(stack, initial), (cost + COST[INSERT], edits + INSERT))]
    return tops


def after_turn(tops: Tops, initial: str, fault: int) -> Tops:
    """The merged stacks after one more turn, whose role has this initial.

    Blank and repeated turns must be deleted; keeping a turn that was cut off costs extra.
    """
    found: Tops = {}
    for stack, (cost, edits) in tops.items():
        _offer(found, stack, (cost + COST[DELETE], edits + DELETE))
        if fault not in (BLANK, DUPLICATE):
            kept = cost + (CUT_OFF_COST if fault == TRUNCATED else 0)
            _offer(found, advance(stack, initial), (kept, edits + KEEP))
            for role in "ua":
                _offer(found, advance(stack, role), (kept + COST[REROLE], edits + REROLE))
    return with_insertions(found)


def cheapest(tops: Tops) -> tuple[int, str]:
    """Cost and edits of the best complete conversation."""
    return min(way for stack, way in tops.items() if stack.state in ACCEPTING)
