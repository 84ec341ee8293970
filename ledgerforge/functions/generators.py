"""Declarative column generators compiled to native Spark expressions.

A ``TableSpec`` is an ordered list of ``ColumnSpec`` (name, Spark type,
generator, nullable, null probability). ``generate`` turns it into
``spark.range`` plus one projection: no Python runs per row, no shuffle
happens, and every value depends only on (seed, table, column, row number),
so output is identical for any partitioning, any batch split and any resume
point.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions import draws

ROW_KEY = "_n"
ROWS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class DrawContext:
    seed: int
    scope: str
    key: object = ROW_KEY

    def u(self, purpose: str) -> Column:
        return draws.uniform(self.seed, self.scope, purpose, self.key)

    def int_between(self, purpose: str, low: int, high: int) -> Column:
        return draws.uniform_int(self.seed, self.scope, purpose, self.key, low, high)


class Generator:
    """A column generator; ``expr`` returns the value column for a draw context.

    ``helpers`` names expensive intermediate columns that ``expr`` reads
    several times; they are computed in an earlier projection, so Catalyst
    keeps them as one evaluation per row instead of inlining copies.
    """

    def helpers(self, ctx: DrawContext) -> dict:
        return {}

    def expr(self, ctx: DrawContext) -> Column:
        raise NotImplementedError


def helper_name(ctx: DrawContext, purpose: str) -> str:
    return "_h_" + re.sub(r"\W", "_", f"{ctx.scope}.{purpose}")


@dataclass(frozen=True)
class Sequence(Generator):
    """``start + (n - 1) * step`` for row n, as a 64-bit integer."""
    start: int = 1
    step: int = 1

    def expr(self, ctx: DrawContext) -> Column:
        n = F.col(ctx.key) if isinstance(ctx.key, str) else ctx.key
        return F.lit(int(self.start)) + (n.cast("long") - F.lit(1)) * F.lit(int(self.step))


@dataclass(frozen=True)
class RandomInt(Generator):
    """Uniform integer, both ends included."""
    min: int
    max: int

    def expr(self, ctx: DrawContext) -> Column:
        return ctx.int_between("value", self.min, self.max)


@dataclass(frozen=True)
class RandomFloat(Generator):
    """Uniform in [min, max), rounded to ``precision`` places."""
    min: float
    max: float
    precision: int = 2

    def expr(self, ctx: DrawContext) -> Column:
        if self.max < self.min:
            raise ValueError("inverted float range")
        value = F.lit(float(self.min)) + ctx.u("value") * F.lit(float(self.max) - float(self.min))
        # Half-up rounding to `precision` places in double arithmetic (cheaper than decimal rounding).
        scale = F.lit(float(10 ** int(self.precision)))
        return F.floor(value * scale + F.lit(0.5)) / scale


ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


@dataclass(frozen=True)
class RandomString(Generator):
    """Text of a length drawn from [min_length, max_length].

    The default alphabet is lowercase hex; any other alphabet draws each
    character independently.
    """
    min_length: int
    max_length: int | None = None
    alphabet: str = "hex"

    def expr(self, ctx: DrawContext) -> Column:
        hi = self.min_length if self.max_length is None else self.max_length
        if hi < self.min_length or self.min_length < 0:
            raise ValueError("invalid string length range")
        length = F.lit(int(hi)) if hi == self.min_length else ctx.int_between("length", self.min_length, hi)
        if self.alphabet == "hex":
            text = draws.hex_digits(ctx.seed, ctx.scope, "value", ctx.key, hi)
            return text if hi == self.min_length else F.substring(text, F.lit(1), length.cast("int"))
        if self.alphabet == ALPHANUMERIC:
            text = draws.alphanumeric(ctx.seed, ctx.scope, "value", ctx.key, hi)
            return text if hi == self.min_length else F.substring(text, F.lit(1), length.cast("int"))
        alphabet = self.alphabet
        size = len(alphabet)
        key = F.col(ctx.key) if isinstance(ctx.key, str) else ctx.key

        prefix = draws.coordinate_seed(ctx.seed, ctx.scope, "char")

        def char(i):
            h = F.xxhash64(F.lit(prefix), key, i)
            return F.substring(F.lit(alphabet), (F.pmod(h, F.lit(size)) + 1).cast("int"), 1)
        chars = F.transform(F.sequence(F.lit(1), length.cast("int")), char)
        return F.when(length > 0, F.array_join(chars, "")).otherwise(F.lit(""))


@dataclass(frozen=True)
class Choice(Generator):
    """Uniform pick among the given values (strings, numbers or booleans)."""
    values: tuple

    def expr(self, ctx: DrawContext) -> Column:
        if not self.values:
            raise ValueError("choice needs at least one value")
        if len(self.values) == 1:
            return F.lit(self.values[0])
        index = (F.lit(1) + F.floor(ctx.u("value") * F.lit(len(self.values)))).cast("int")
        return F.element_at(F.array(*[F.lit(v) for v in self.values]), index)


@dataclass(frozen=True)
class Constant(Generator):
    value: object

    def expr(self, ctx: DrawContext) -> Column:
        return F.lit(self.value)


def _ntz(value) -> Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def _seconds(value) -> int:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return int(value.replace(tzinfo=dt.timezone.utc).timestamp())


@dataclass(frozen=True)
class DateTime(Generator):
    """Whole-second timestamps in [start, end); both bounds are explicit, never the clock."""
    start: object
    end: object

    def expr(self, ctx: DrawContext) -> Column:
        span = _seconds(self.end) - _seconds(self.start)
        if span <= 0:
            raise ValueError(f"empty or inverted datetime range {self.start!r}..{self.end!r}")
        offset = F.floor(ctx.u("value") * F.lit(span)).cast("long")
        return F.timestamp_add("SECOND", offset, _ntz(self.start))


@dataclass(frozen=True)
class Uuid(Generator):
    """Version-4 UUID text."""

    def helpers(self, ctx: DrawContext) -> dict:
        return {helper_name(ctx, "value"): draws.hex_digits(ctx.seed, ctx.scope, "value", ctx.key, 32)}

    def expr(self, ctx: DrawContext) -> Column:
        return draws.uuid4_from_hex(F.col(helper_name(ctx, "value")))


@dataclass(frozen=True)
class Boolean(Generator):
    """True with probability ``p_true``."""
    p_true: float = 0.5

    def expr(self, ctx: DrawContext) -> Column:
        return ctx.u("value") < F.lit(float(self.p_true))


@dataclass(frozen=True)
class JsonObject(Generator):
    """JSON text of an object whose fields come from nested generators."""
    fields: tuple  # of (name, Generator)

    def helpers(self, ctx: DrawContext) -> dict:
        out = {}
        for name, g in self.fields:
            out.update(g.helpers(DrawContext(ctx.seed, f"{ctx.scope}.{name}", ctx.key)))
        return out

    def expr(self, ctx: DrawContext) -> Column:
        parts = [g.expr(DrawContext(ctx.seed, f"{ctx.scope}.{name}", ctx.key)).alias(name)
                 for name, g in self.fields]
        return F.to_json(F.struct(*parts))


@dataclass(frozen=True)
class CopyOf(Generator):
    """The value another (earlier) column of the same row received."""
    column: str

    def expr(self, ctx: DrawContext) -> Column:
        return F.col(self.column)


@dataclass(frozen=True)
class FromInput(Generator):
    """An input column passed through unchanged (used when completing supplied records)."""
    column: str

    def expr(self, ctx: DrawContext) -> Column:
        return F.col(self.column)


@dataclass(frozen=True)
class Expression(Generator):
    """Any SQL expression over earlier columns of the row."""
    sql: str

    def expr(self, ctx: DrawContext) -> Column:
        return F.expr(self.sql)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    generator: Generator
    nullable: bool = False
    null_probability: float = 0.0


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple = field(default_factory=tuple)
    description: str = ""

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def replace(self, **generators) -> "TableSpec":
        """A copy with some columns' generators replaced (by name)."""
        cols = []
        for c in self.columns:
            g = generators.get(c.name)
            cols.append(c if g is None else ColumnSpec(c.name, c.type, g, c.nullable, c.null_probability))
        return TableSpec(self.name, tuple(cols), self.description)


def _deferred(g: Generator) -> bool:
    return isinstance(g, (CopyOf, Expression))


def keeps_value(spec: TableSpec, col: ColumnSpec, seed: int, key=ROW_KEY) -> Column:
    """True where the column's NULL gate lets the generated value through."""
    ctx = DrawContext(int(seed), f"{spec.name}.{col.name}", key)
    p = float(col.null_probability) if col.nullable else 0.0
    if p >= 1.0:
        return F.lit(False)
    if p <= 0.0:
        return F.lit(True)
    return ctx.u("null") >= F.lit(p)


def column_expr(spec: TableSpec, col: ColumnSpec, seed: int, key=ROW_KEY) -> Column:
    """The typed, NULL-gated expression for one column."""
    ctx = DrawContext(int(seed), f"{spec.name}.{col.name}", key)
    value = col.generator.expr(ctx)
    p = float(col.null_probability) if col.nullable else 0.0
    if p >= 1.0:
        value = F.lit(None)
    elif p > 0.0:
        value = F.when(ctx.u("null") >= F.lit(p), value)
    return value.cast(col.type).alias(col.name)


def spec_helpers(spec: TableSpec, seed: int, key=ROW_KEY) -> dict:
    out = {}
    for c in spec.columns:
        out.update(c.generator.helpers(DrawContext(int(seed), f"{spec.name}.{c.name}", key)))
    return out


def apply_spec(df: DataFrame, spec: TableSpec, seed: int, key=ROW_KEY, keep: list | None = None) -> DataFrame:
    """Project ``spec``'s columns over ``df``, whose ``key`` column numbers the rows.

    Helper columns (hashes read several times) are computed first; generators
    that read other columns (copies, expressions) run in a last projection
    over the generated values.
    """
    keep = list(keep or [])
    helpers = spec_helpers(spec, seed, key)
    if helpers:
        df = df.select("*", *[col.alias(name) for name, col in helpers.items()])
    deferred = {c.name for c in spec.columns if _deferred(c.generator)}
    if not deferred:
        return df.select(*keep, *[column_expr(spec, c, seed, key) for c in spec.columns])
    names = {c.name for c in spec.columns}
    carry = [c for c in df.columns if c not in names and c not in keep and c not in helpers]
    staged = df.select(*keep, *carry, *[column_expr(spec, c, seed, key)
                                       for c in spec.columns if c.name not in deferred])
    return staged.select(*keep, *[column_expr(spec, c, seed, key) if c.name in deferred else F.col(c.name)
                                  for c in spec.columns])


def row_numbers(spark: SparkSession, rows: int, first: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Rows numbered ``first .. first + rows - 1`` in column ``_n``, spread over partitions."""
    if rows < 0:
        raise ValueError("rows must not be negative")
    if num_partitions is None:
        # Enough partitions for every core, and about ROWS_PER_PARTITION rows each at scale.
        num_partitions = max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))
    parts = max(1, min(num_partitions, rows)) if rows else 1
    return spark.range(first, first + rows, 1, parts).withColumnRenamed("id", ROW_KEY)


def generate(spark: SparkSession, spec: TableSpec, rows: int, seed: int = 0, first: int = 1,
             num_partitions: int | None = None, keep_row_number: bool = False) -> DataFrame:
    """The table ``spec`` for row numbers ``first .. first + rows - 1``."""
    base = row_numbers(spark, rows, first, num_partitions)
    return apply_spec(base, spec, seed, ROW_KEY, keep=[ROW_KEY] if keep_row_number else None)
