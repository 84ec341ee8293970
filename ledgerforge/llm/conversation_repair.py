"""Conversations brought to the form system?, (user, assistant)+ with the fewest, cheapest edits.

All turns are numbered in their order and cut into blocks of ``BLOCK_TURNS``, whatever conversation
they belong to. A block solves the conversations that lie inside it. Of those that cross its borders
it says what each possible parse stack at its start leads to, and these answers are then put together
in order. So a very long conversation is repaired by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.ordinal import with_row_number
from ledgerforge.llm import role_grammar as G
from ledgerforge.llm.storage import stored, text_slices
from ledgerforge.llm.word_hashes import text_bytes

BLOCK_TURNS = 4096
_STACKS = G.reachable_stacks()
_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_PLAN = ("first_place long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "edits string")
_PIECE = _PLAN + (", open boolean, low long, high long, turns long, first_role string, last_role string, "
                  "entry int, exit int")
_EDITED = "position long, place long, role string, edit string"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``place``, the number of each row in the order of all conversations.

    A null role or text becomes one space. Inside a conversation rows follow their ``turn``, nulls
    first; equal turns follow role and text. Rows without ``conv_id`` form one conversation.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    order = [F.col(name).asc_nulls_first() for name in ("conv_id", "turn", "role", "text")]
    return stored(with_row_number(rows, order, "place"), "ordered-turns")


def _with_faults(turns: DataFrame) -> DataFrame:
    """``place, conv_id, turn, initial`` (of the role) and the first ``fault`` of each turn."""
    same = F.md5(F.to_json(F.struct("conv_id", "role", "text")))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    rows = stored(turns.select("place", "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), same.alias("same"),
                               last.alias("last")), "turn-ends")
    repeated = rows.groupBy("same").agg(F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1")
    return rows.join(repeated, "same", "left").select("place", "conv_id", "turn", "initial", F.when(
        F.col("last") == "", G.BLANK).when(F.col("place") > F.col("first_place"), G.DUPLICATE).when(
        ~F.col("last").isin(".", "!", "?"), G.TRUNCATED).otherwise(G.NO_FAULT).alias("fault"))


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _block(rows: pa.Table) -> pa.Table:
    """Solved conversations of one block, and the ways through those that cross its borders."""
    pieces = [list(piece) for _, piece in groupby(rows.sort_by("place").to_pylist(), key=lambda row: row["conv_id"])]
    found = []
    for number, piece in enumerate(pieces):
        known = [row["turn"] for row in piece if row["turn"] is not None]
        roles, faults = [row["initial"] for row in piece], [row["fault"] for row in piece]
        low, high, turns = min(known, default=None), max(known, default=None), len(set(known))
        own = {"conv_id": piece[0]["conv_id"], "first_place": piece[0]["place"], "open": number in (0, len(pieces) - 1),
               "low": low, "high": high, "turns": turns, "gaps": _gaps(low, high, turns),
               "blank": faults.count(G.BLANK), "duplicate": faults.count(G.DUPLICATE),
               "truncated": faults.count(G.TRUNCATED),
               "illegal": sum(not _legal(*pair) for pair in zip(roles, roles[1:])),
               "first_role": roles[0], "last_role": roles[-1]}
        for entry, stack in enumerate(_STACKS if number == 0 else _STACKS[:1]):
            tops = G.with_insertions({stack: (0, "")})
            for initial, fault in zip(roles, faults):
                tops = G.after_turn(tops, initial, fault)
            ways = [(_STACKS.index(top), *way) for top, way in tops.items()] if own["open"] else [(0, *G.cheapest(tops))]
            found += [own | {"entry": entry, "exit": leaves, "cost": cost, "edits": edits} for leaves, cost, edits in ways]
    return pa.Table.from_pylist(found, pa.schema([rows.schema.field("conv_id"), *_arrow_fields(_PIECE)]))


def _arrow_fields(schema: str) -> list[pa.Field]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    return [pa.field(name, kinds[kind]) for name, kind in (part.split(" ") for part in schema.split(", "))]


def _gaps(low: int | None, high: int | None, turns: int) -> int:
    return 0 if low is None else high - low + 1 - turns


def _join_pieces(ways: pa.Table) -> pa.Table:
    """One conversation from its pieces in order."""
    tops: G.Tops = {_STACKS[0]: (0, "")}
    total, low, high, turns, last_role = dict.fromkeys(_COUNTS, 0), None, None, 0, None
    rows = ways.sort_by("first_place").to_pylist()
    for _, piece in groupby(rows, key=lambda row: row["first_place"]):
        piece = list(piece)
        own, after = piece[0], {}
        for way in piece:
            if _STACKS[way["entry"]] in tops:
                cost, edits = tops[_STACKS[way["entry"]]]
                top, whole = _STACKS[way["exit"]], (cost + way["cost"], edits + way["edits"])
                after[top] = min(whole, after.get(top, whole))
        tops = after
        total = {name: total[name] + own[name] for name in _COUNTS}
        total["illegal"] += last_role is not None and not _legal(last_role, own["first_role"])
        last_role = own["last_role"]
        if own["low"] is not None:
            turns += own["turns"] - (own["low"] == high)
            low, high = own["low"] if low is None else low, own["high"]
    cost, edits = G.cheapest(tops)
    found = {"conv_id": rows[0]["conv_id"], "first_place": rows[0]["first_place"], "gaps": _gaps(low, high, turns),
             **total, "cost": cost, "edits": edits}
    return pa.Table.from_pylist([found], pa.schema([ways.schema.field("conv_id"), *_arrow_fields(_PLAN)]))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``ordered_turns``: its faults and its cheapest repair.

    ``first_place``; ``gaps`` (missing turn numbers); turns that are ``blank``, a ``duplicate`` of an
    earlier one or ``truncated`` (don't end with . ! or ?), each counted once, in this order;
    ``illegal`` neighbours; ``cost``; and ``edits``, one letter for each: K keep, R give the role
    user or assistant, D delete, I insert an empty turn. Of equally cheap repairs the one with the
    least ``edits`` is taken. One conversation's ``edits`` must fit a string.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    blocks = _with_faults(turns).withColumn("block", F.floor(F.col("place") / BLOCK_TURNS))
    pieces = stored(blocks.groupBy("block").applyInArrow(
        lambda rows: _block(rows), f"conv_id {kind}, {_PIECE}"), "repair-pieces")
    inside = pieces.where(~F.col("open")).select("conv_id", "first_place", "gaps", *_COUNTS, "cost", "edits")
    crossing = pieces.where("open").groupBy("conv_id").applyInArrow(
        lambda ways: _join_pieces(ways), f"conv_id {kind}, {_PLAN}")
    return stored(inside.unionByName(crossing), "repair-plans")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that ``plans`` leave: ``conv_id, position, role, text, edit`` (K, R or I).

    ``position`` counts from 0 in each conversation. A conversation without remaining turns has no row.
    """

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "edits"):
                yield _remaining(part)

    kind = plans.schema["conv_id"].dataType.simpleString()
    edits = plans.select("conv_id", "first_place", "edits").mapInArrow(edited, f"conv_id {kind}, {_EDITED}")
    return edits.join(turns.select("place", F.col("role").alias("old_role"), "text"), "place", "left").select(
        "conv_id", "position", F.when(F.col("edit") == G.KEEP, F.col("old_role")).otherwise(F.col("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit")


def _remaining(plans: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each turn that the edits leave. A user's turns have even numbers after the system's."""
    letters, first = text_bytes(plans.column("edits"))
    stays, inserted = letters != ord(G.DELETE), letters == ord(G.INSERT)
    owner = np.repeat(np.arange(len(plans)), np.diff(first))
    before = np.concatenate([[0], np.cumsum(stays)])
    read = np.concatenate([[0], np.cumsum(~inserted)])
    position = before[:-1] - before[first[owner]]
    place = plans.column("first_place").to_numpy()[owner] + read[:-1] - read[first[owner]]
    system = np.diff(before[first])[owner] % 2
    return pa.RecordBatch.from_pydict({
        "conv_id": plans.column("conv_id").take(pa.array(owner[stays])), "position": position[stays],
        "place": pa.array(place[stays], mask=inserted[stays]),
        "role": np.where((position - system) % 2 == 0, "user", "assistant")[stays],
        "edit": letters[stays].view("S1").astype("U1")})
