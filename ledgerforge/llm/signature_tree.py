"""Signature trees over token sets, and a dual traversal that finds the links of a block.

Each node holds the OR of its members' token bitmaps, their size range and the most tokens that
any member lost to bit collisions. From these follows the largest overlap that any pair below two
nodes can have; node pairs that cannot reach the similarity, and those already joined in one
component, are cut off with all that lies below them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORDS = 64
FANOUT = 8
PAIRS_AT_ONCE = 8192


@dataclass
class Level:
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    lost: np.ndarray


def _documents(sets: list[np.ndarray]) -> Level:
    sizes = np.array([len(tokens) for tokens in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    bit = (np.concatenate(sets) % np.uint64(WORDS * 64)).astype(np.int64)
    bitmaps = np.zeros((len(sets), WORDS), np.uint64)
    np.bitwise_or.at(bitmaps, (owner, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
    return Level(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64))


def build_levels(sets: list[np.ndarray]) -> list[Level]:
    """The tree from its documents up; neighbours in the given order share a parent."""
    levels = [_documents(sets)]
    while len(levels[-1].smallest) > FANOUT:
        below = levels[-1]
        begins = np.arange(0, len(below.smallest), FANOUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bitmaps, begins, axis=0),
                            np.minimum.reduceat(below.smallest, begins),
                            np.maximum.reduceat(below.largest, begins),
                            np.maximum.reduceat(below.lost, begins)))
    return levels


def _reachable(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs may hold two sets with ``100 * overlap >= percent * union``."""
    keep = np.zeros(len(a), bool)
    for begin in range(0, len(a), PAIRS_AT_ONCE):
        x, y = a[begin:begin + PAIRS_AT_ONCE], b[begin:begin + PAIRS_AT_ONCE]
        shared = np.bitwise_count(level.bitmaps[x] & level.bitmaps[y]).sum(axis=1, dtype=np.int64)
        most = np.minimum(shared + np.minimum(level.lost[x], level.lost[y]),
                          np.minimum(level.largest[x], level.largest[y]))
        needed = percent * (level.smallest[x] + level.smallest[y])
        keep[begin:begin + PAIRS_AT_ONCE] = (100 + percent) * most >= needed
    return keep


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact test on two arrays of distinct tokens."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    overlap = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * overlap >= percent * (len(a) + len(b) - overlap)


def block_links(sets: list[np.ndarray], labels: np.ndarray, open_: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all components of a block: pairs of positions in ``sets``.

    ``labels`` says which sets are joined already. Only pairs with an ``open_`` member are
    compared. Of the links inside one component only a spanning tree is returned.
    """
    order = np.lexsort(([int(tokens.min()) if len(tokens) else 0 for tokens in sets],
                        [len(tokens) for tokens in sets]))
    sets, open_ = [sets[i] for i in order], open_[order]
    labels = np.unique(labels[order], return_inverse=True)[1]
    levels, found = build_levels(sets), []

    def worth(depth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if depth:
            begins = np.arange(0, len(sets), FANOUT ** depth)
            low, high = np.minimum.reduceat(labels, begins), np.maximum.reduceat(labels, begins)
            some = np.logical_or.reduceat(open_, begins)
            return ((low[a] != high[b]) | (high[a] != low[b])) & (some[a] | some[b])
        return (labels[a] != labels[b]) & (open_[a] | open_[b])

    def descend(depth: int, a: np.ndarray, b: np.ndarray) -> None:
        keep = worth(depth, a, b)
        a, b = a[keep], b[keep]
        keep = _reachable(levels[depth], a, b, percent)
        a, b = a[keep], b[keep]
        if depth == 0:
            while len(a):
                x, y = int(a[0]), int(b[0])
                a, b = a[1:], b[1:]
                if similar(sets[x], sets[y], percent):
                    found.append((int(order[x]), int(order[y])))
                    labels[labels == labels[y]] = labels[x]
                    keep = labels[a] != labels[b]
                    a, b = a[keep], b[keep]
            return
        step = np.arange(FANOUT)
        below = len(levels[depth - 1].smallest)
        for begin in range(0, len(a), 64):
            left = (a[begin:begin + 64, None, None] * FANOUT + step[:, None]).repeat(FANOUT, axis=2).ravel()
            right = (b[begin:begin + 64, None, None] * FANOUT + step).repeat(FANOUT, axis=1).ravel()
            keep = (left < below) & (right < below) & ((left < right) if depth == 1 else (left <= right))
            descend(depth - 1, left[keep], right[keep])

    top = len(levels) - 1
    first, second = np.triu_indices(len(levels[top].smallest), k=1 if top == 0 else 0)
    near = np.argsort(second - first, kind="stable")
    descend(top, first[near], second[near])
    return found
