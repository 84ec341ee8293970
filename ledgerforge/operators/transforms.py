"""Column transformations for building entity-resolution test data, and row changes.

Kinds: ``Template`` (fill ``{column}`` placeholders), ``Mutate`` (one typo:
replace, delete or insert one character), ``Swap`` (exchange two columns in
a random share of rows) and ``Lookup`` (many-to-one equi-join that
overwrites a column). Batches of them fold into projections and joins over
one DataFrame, written once. Every random decision is a seeded draw keyed on
the row's key column, so results do not depend on partitioning.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions import draws

# Lookup tables up to this many rows are broadcast to the looked-up side.
BROADCAST_LOOKUP_ROWS = 1_000_000

_PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def template_parts(template: str) -> list[tuple[str, str]]:
    """Split a template into ('text', literal) and ('column', name) parts."""
    parts, pos = [], 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(("text", template[pos:m.start()]))
        parts.append(("column", m.group(1)))
        pos = m.end()
    if pos < len(template):
        parts.append(("text", template[pos:]))
    return parts


def template_expr(template: str, columns: list[str], lowercase: bool = False) -> Column:
    """Text built from literal parts and columns as text; NULL when any referenced value is NULL."""
    pieces = []
    for kind, value in template_parts(template):
        if kind == "column":
            if value not in columns:
                raise ValueError(f"template refers to unknown column {value!r}")
            pieces.append(F.col(value).cast("string"))
        else:
            pieces.append(F.lit(value))
    expr = F.concat(*pieces) if pieces else F.lit("")
    return F.lower(expr) if lowercase else expr


@dataclass(frozen=True)
class Template:
    column: str
    template: str
    lowercase: bool = False


@dataclass(frozen=True)
class Mutate:
    column: str
    probability: float
    operations: tuple = ("replace", "delete", "insert")


@dataclass(frozen=True)
class Swap:
    column1: str
    column2: str
    probability: float


@dataclass(frozen=True)
class Lookup:
    column: str
    from_table: str
    from_column: str
    target_key: str
    lookup_key: str
    on_miss: str = "null"


def _key_col(key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def mutate_expr(column: str, probability: float, operations, seed: int, scope: str, key) -> Column:
    """One typo with probability ``probability``: an operation drawn uniformly, then one position.

    Positions are 1..length for replace and delete and 1..length+1 for insert.
    NULL stays NULL; on an empty string replace and insert give 'X' and
    delete leaves ''.
    """
    ops = tuple(operations)
    if not ops or any(op not in ("replace", "delete", "insert") for op in ops):
        raise ValueError("operations must be a non-empty subset of replace, delete, insert")
    value = F.col(column).cast("string")
    length = F.length(value)
    gate = draws.uniform(seed, scope, "gate", key) < F.lit(float(probability))
    op_index = F.floor(draws.uniform(seed, scope, "operation", key) * F.lit(len(ops))).cast("int")
    u_pos = draws.uniform(seed, scope, "position", key)
    pos_in = (F.floor(u_pos * length) + 1).cast("int")
    pos_insert = (F.floor(u_pos * (length + 1)) + 1).cast("int")
    edits = {
        "replace": F.when(length == 0, F.lit("X")).otherwise(F.overlay(value, F.lit("X"), pos_in, F.lit(1))),
        "delete": F.when(length == 0, F.lit("")).otherwise(F.overlay(value, F.lit(""), pos_in, F.lit(1))),
        "insert": F.overlay(value, F.lit("X"), pos_insert, F.lit(0)),
    }
    chosen = None
    for i, op in enumerate(ops):
        chosen = F.when(op_index == i, edits[op]) if chosen is None else chosen.when(op_index == i, edits[op])
    return F.when(value.isNotNull() & gate, chosen).otherwise(value)


def swap_columns(df: DataFrame, column1: str, column2: str, probability: float, seed: int, scope: str,
                 key) -> DataFrame:
    """Exchange two columns' values in a random share of rows; both move on one draw."""
    fire = draws.uniform(seed, scope, "swap", key) < F.lit(float(probability))
    return df.withColumns({
        column1: F.when(fire, F.col(column2)).otherwise(F.col(column1)),
        column2: F.when(fire, F.col(column1)).otherwise(F.col(column2)),
    })


def _require_unique(side: DataFrame, key: str, lookup_key: str) -> None:
    """Refuse a lookup side in which a key other than NULL repeats."""
    if side.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).head(1):
        raise ValueError(f"lookup table has repeated keys in {lookup_key!r}")


def lookup(df: DataFrame, dim: DataFrame, column: str, from_column: str, target_key: str,
           lookup_key: str, on_miss: str = "null", check_unique: bool = True) -> DataFrame:
    """Overwrite ``column`` with ``dim.from_column`` where ``df.target_key = dim.lookup_key``.

    Many-to-one: repeated lookup keys are an error. A miss (NULL key or no
    match) gives NULL, or keeps the old value with ``on_miss='keep'``. The
    lookup side is broadcast only when its checked row count is small.
    """
    if on_miss not in ("null", "keep"):
        raise ValueError("on_miss must be 'null' or 'keep'")
    side = dim.select(F.col(lookup_key).alias("_lk_key"), F.col(from_column).alias("_lk_value")) \
        .where(F.col("_lk_key").isNotNull())
    if check_unique:
        _require_unique(side, "_lk_key", lookup_key)
    size = side.count()
    side = F.broadcast(side) if size <= BROADCAST_LOOKUP_ROWS else side
    joined = df.join(side, df[target_key] == side["_lk_key"], "left")
    new = F.col("_lk_value") if on_miss == "null" else F.when(
        F.col("_lk_key").isNotNull(), F.col("_lk_value")).otherwise(F.col(column))
    target_type = dict(df.dtypes)[column]
    return joined.withColumn(column, new.cast(target_type)).drop("_lk_key", "_lk_value").select(*df.columns)


def apply_batches(df: DataFrame, batches: list, seed: int, key="id", lookups: dict | None = None,
                  lookups_first: bool = False) -> tuple[DataFrame, int]:
    """Apply ordered batches; returns the result and how many non-empty batches ran.

    Within a batch, swaps run first in their order; then every other
    assignment is computed from the values after the swaps, all at once.
    Two assignments to one column in a batch are an error. With
    ``lookups_first`` the lookups of a batch run before its swaps.
    """
    applied = 0
    lookups = lookups or {}
    for b, batch in enumerate(batches):
        if not batch:
            continue
        applied += 1
        targets = [t.column for t in batch if not isinstance(t, Swap)]
        dupes = {c for c in targets if targets.count(c) > 1}
        if dupes:
            raise ValueError(f"batch {b} assigns {sorted(dupes)} more than once")
        swaps = [t for t in batch if isinstance(t, Swap)]
        looks = [t for t in batch if isinstance(t, Lookup)]
        if lookups_first:
            for t in looks:
                df = lookup(df, lookups[t.from_table], t.column, t.from_column, t.target_key,
                            t.lookup_key, t.on_miss)
            looks = []
        for i, t in enumerate(swaps):
            df = swap_columns(df, t.column1, t.column2, t.probability, seed,
                              f"batch{b}.swap{i}.{t.column1}.{t.column2}", key)
        assignments = {}
        for i, t in enumerate(batch):
            if isinstance(t, Template):
                assignments[t.column] = template_expr(t.template, df.columns, t.lowercase)
            elif isinstance(t, Mutate):
                assignments[t.column] = mutate_expr(t.column, t.probability, t.operations, seed,
                                                    f"batch{b}.mutate{i}.{t.column}", _key_col(key))
        staged = df
        for i, t in enumerate(looks):
            side = lookups[t.from_table].select(F.col(t.lookup_key).alias(f"_lk{i}_key"),
                                                F.col(t.from_column).alias(f"_lk{i}_value"))
            _require_unique(side, f"_lk{i}_key", t.lookup_key)
            side = F.broadcast(side) if side.count() <= BROADCAST_LOOKUP_ROWS else side
            staged = staged.join(side, staged[t.target_key] == side[f"_lk{i}_key"], "left")
            new = F.col(f"_lk{i}_value") if t.on_miss == "null" else F.when(
                F.col(f"_lk{i}_key").isNotNull(), F.col(f"_lk{i}_value")).otherwise(F.col(t.column))
            assignments[t.column] = new
        types = dict(df.dtypes)
        df = staged.select(*[
            assignments[c].cast(types[c]).alias(c) if c in assignments else F.col(c) for c in df.columns])
    return df, applied


def update_where(df: DataFrame, predicate: Column, assignments: dict) -> DataFrame:
    """Set ``column = literal`` for every assignment on rows where ``predicate`` is true."""
    hit = F.coalesce(predicate, F.lit(False))
    types = dict(df.dtypes)
    unknown = [c for c in assignments if c not in types]
    if unknown:
        raise ValueError(f"unknown columns {unknown}")
    return df.withColumns({
        c: F.when(hit, F.lit(v).cast(types[c])).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_ids(df: DataFrame, ids) -> DataFrame:
    """Rows whose id is not among ``ids`` (a list, or a DataFrame with an ``id`` column)."""
    if isinstance(ids, DataFrame):
        return df.join(ids.select("id").where(F.col("id").isNotNull()).distinct(), "id", "left_anti") \
            .select(*df.columns)
    if isinstance(ids, str):
        ids = [ids]
    return df.where(~F.coalesce(F.col("id").isin(list(ids)), F.lit(False)))
