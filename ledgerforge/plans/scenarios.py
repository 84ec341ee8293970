"""Data generation jobs: tables from specs, dictionaries, lookups and whole scenarios.

All generation is ``spark.range`` plus projections (see
``functions.generators``); dictionary picks and lookups are equi-joins on a
drawn index, broadcast only when the dictionary's row count is checked to be
small. Writes go through ``sources.catalog`` helpers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.functions import draws
from ledgerforge.functions.generators import (
    ROW_KEY, ColumnSpec, FromInput, Sequence, TableSpec, apply_spec, generate, keeps_value, row_numbers,
)
from ledgerforge.functions.hashing import bulk_key_hash
from ledgerforge.functions.ordinal import with_row_number
from ledgerforge.operators.transforms import Lookup, apply_batches, lookup, template_expr
from ledgerforge.plans import specs
from ledgerforge.session import checkpoint_root
from ledgerforge.sources import catalog
from ledgerforge.sources.file_folders import append_files, read_files
from ledgerforge.sources.schemas import LEDGER_FIELDS

# Dictionaries up to this many rows are broadcast to the picking side.
BROADCAST_DICTIONARY_ROWS = 1_000_000


def generate_table(spark: SparkSession, spec: TableSpec, rows: int, seed: int = 0,
                   target: str | None = None, drop_first: bool = False, truncate_first: bool = False,
                   optimize: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Generate ``rows`` rows of ``spec``; optionally drop/truncate, append to ``target`` and compact.

    Rows appended to a table that already holds some continue it (see ``continued``).
    """
    df = generate(spark, spec, rows, seed, num_partitions=num_partitions)
    if target is None:
        return df
    if drop_first:
        catalog.drop_path(spark, target)
    if truncate_first:
        catalog.truncate_path(spark, target, df.schema)
    if catalog.path_exists(spark, target):
        df = continued(spark, spec, read_files(spark, target, df.schema), rows, seed)
    append_files(df, target)
    if optimize:
        catalog.compact(spark, target)
    return read_files(spark, target, df.schema)


def batch_bounds(rows: int, batch_size: int) -> list[tuple[int, int, int]]:
    """(batch_no, first_row, last_row) of consecutive slices; b <= 0 or b >= rows means one batch."""
    if rows <= 0:
        return []
    if batch_size <= 0 or batch_size >= rows:
        return [(1, 1, rows)]
    return [(i + 1, start, min(start + batch_size - 1, rows))
            for i, start in enumerate(range(1, rows + 1, batch_size))]


def generate_batched(spark: SparkSession, spec: TableSpec, rows: int, batch_size: int, seed: int,
                     target: str) -> DataFrame:
    """Append ``spec`` in consecutive row slices, one commit per slice; returns one row per batch.

    Each slice is ``spark.range(first, last + 1)`` with the same seed, so the
    table equals a single unbatched run row for row.
    """
    report = []
    for batch_no, first, last in batch_bounds(rows, batch_size):
        part = generate(spark, spec, last - first + 1, seed, first=first)
        part.write.mode("append").parquet(target)
        report.append((batch_no, first, last, last - first + 1))
    schema = "batch_no int, first_row bigint, last_row bigint, rows bigint"
    return spark.createDataFrame(report, schema)


def sequence_column(spec: TableSpec) -> ColumnSpec:
    for c in spec.columns:
        if isinstance(c.generator, Sequence):
            return c
    raise ValueError("the spec has no sequence column")


def continued(spark: SparkSession, spec: TableSpec, existing: DataFrame, rows: int, seed: int) -> DataFrame:
    """``rows`` new rows of ``spec`` that follow ``existing`` ones without repeating them.

    A sequence column continues after its greatest value. Without one, row
    numbers continue after the count of existing rows.
    """
    if any(isinstance(c.generator, Sequence) for c in spec.columns):
        return resume_sequence(spark, spec, existing, rows, seed)
    return generate(spark, spec, rows, seed, first=existing.count() + 1)


def resume_sequence(spark: SparkSession, spec: TableSpec, existing: DataFrame, rows: int,
                    seed: int) -> DataFrame:
    """New rows continuing the sequence column after its current maximum.

    New ids are ``max + step, max + 2 * step, ...`` (``start`` when empty);
    every other column is drawn with the new id as the row key, so new rows
    never repeat earlier ones.
    """
    seq = sequence_column(spec)
    step = seq.generator.step
    current = existing.agg(F.max(seq.name)).first()[0]
    first_id = seq.generator.start if current is None else int(current) + step
    base = row_numbers(spark, rows).select(
        (F.lit(first_id) + (F.col(ROW_KEY) - F.lit(1)) * F.lit(step)).alias(seq.name))
    others = TableSpec(spec.name, tuple(
        ColumnSpec(c.name, c.type, FromInput(seq.name) if c.name == seq.name else c.generator,
                   c.nullable, c.null_probability) for c in spec.columns))
    return apply_spec(base, others, seed, key=seq.name)


def indexed_dictionary(dictionary: DataFrame, value_col: str, order_col: str) -> tuple[DataFrame, int]:
    """Dictionary rows numbered 0..m-1 in ``order_col`` order, and m.

    A dictionary within the broadcast limit is numbered by one window over
    its few rows; a larger one by range-partitioned numbering.
    """
    size = dictionary.count()
    rows = dictionary.select(order_col, value_col)
    if size <= BROADCAST_DICTIONARY_ROWS:
        numbered = rows.withColumn("_idx", F.row_number().over(Window.orderBy(F.col(order_col).asc_nulls_last())))
    else:
        numbered = with_row_number(rows, [order_col], "_idx")
    numbered = numbered.select((F.col("_idx") - 1).cast("long").alias("_idx"), F.col(value_col).alias("_dict_value"))
    return numbered, size


def pick_from_dictionary(df: DataFrame, dictionary: DataFrame, value_col: str, order_col: str,
                         seed: int, scope: str, out_col: str, key=ROW_KEY) -> DataFrame:
    """Add ``out_col``: a uniform pick among the dictionary's rows (repeated values count each time)."""
    numbered, size = indexed_dictionary(dictionary, value_col, order_col)
    if size == 0:
        raise ValueError("the dictionary is empty")
    picked = df.withColumn(
        "_idx", F.floor(draws.uniform(seed, scope, "pick", key) * F.lit(size)).cast("long"))
    side = F.broadcast(numbered) if size <= BROADCAST_DICTIONARY_ROWS else numbered
    return picked.join(side, "_idx", "left").drop("_idx").withColumnRenamed("_dict_value", out_col)


def choose_names(spark: SparkSession, names: DataFrame, rows: int, seed: int, kind: str,
                 lang: str) -> DataFrame:
    """``rows`` uniform picks from the name dictionary slice of one kind and language."""
    slice_ = names.where((F.col("kind") == kind) & (F.col("lang") == lang))
    base = row_numbers(spark, rows)
    out = pick_from_dictionary(base, slice_, "name", "name_id", seed, f"names.{kind}.{lang}", "name")
    return out.select(F.col(ROW_KEY).alias("n"), "name")


def scenario_simple(spark: SparkSession, rows: int, seed: int = 0, as_of=specs.DEFAULT_AS_OF) -> DataFrame:
    return generate(spark, specs.simple_spec(as_of), rows, seed)


def people_with_names(spark: SparkSession, names: DataFrame, rows: int, lang: str, seed: int = 0,
                      as_of=specs.DEFAULT_AS_OF) -> DataFrame:
    """People rows with dictionary names and an email built from them."""
    base = row_numbers(spark, rows)
    spec = TableSpec("people", (
        ColumnSpec("score", "double", specs.RandomFloat(0, 100, 2)),
        ColumnSpec("status", "string", specs.Choice(specs.STATUSES)),
        ColumnSpec("created_at", "timestamp_ntz", specs.past(as_of)),
    ))
    first = names.where((F.col("kind") == "first") & (F.col("lang") == lang))
    last = names.where((F.col("kind") == "last") & (F.col("lang") == lang))
    df = pick_from_dictionary(base, first, "name", "name_id", seed, "people.first_name", "first_name")
    df = pick_from_dictionary(df, last, "name", "name_id", seed, "people.last_name", "last_name")
    df = apply_spec(df, spec, seed, keep=[ROW_KEY, "first_name", "last_name"])
    email = template_expr("{first_name}.{last_name}@example.com", df.columns, lowercase=True)
    return df.select(F.col(ROW_KEY).alias("id"), "first_name", "last_name", email.alias("email"),
                     "score", "status", "created_at")


def departments(spark: SparkSession, rows: int = 10000, seed: int = 0) -> DataFrame:
    return generate(spark, specs.departments_spec(), rows, seed)


def employees(spark: SparkSession, names: DataFrame, rows: int, seed: int = 0, departments_count: int = 10000,
              as_of=specs.DEFAULT_AS_OF, first_id: int = 1) -> DataFrame:
    """Employees with dictionary names, a uniform department id and an empty department name."""
    base = row_numbers(spark, rows, first_id)
    first = names.where(F.col("kind") == "first")
    last = names.where(F.col("kind") == "last")
    df = pick_from_dictionary(base, first, "name", "name_id", seed, "employees.first_name", "first_name")
    df = pick_from_dictionary(df, last, "name", "name_id", seed, "employees.last_name", "last_name")
    spec = TableSpec("employees", (
        ColumnSpec("department_id", "int", specs.RandomInt(1, departments_count)),
        ColumnSpec("department_name", "string", specs.Constant("")),
        ColumnSpec("salary", "double", specs.RandomFloat(30000, 200000, 2)),
        ColumnSpec("hire_date", "timestamp_ntz", specs.past(as_of)),
    ))
    df = apply_spec(df, spec, seed, keep=[ROW_KEY, "first_name", "last_name"])
    return df.select(F.col(ROW_KEY).cast("bigint").alias("id"), "first_name", "last_name",
                     "department_id", "department_name", "salary", "hire_date")


def scenario_lookup_demo(spark: SparkSession, names: DataFrame, rows: int, seed: int = 0,
                         target_dir: str | None = None, as_of=specs.DEFAULT_AS_OF) -> DataFrame:
    """Departments 1..10000 and ``rows`` employees whose department name is filled by lookup."""
    depts = departments(spark, 10000, seed)
    staff = employees(spark, names, rows, seed, 10000, as_of)
    filled = lookup(staff, depts, column="department_name", from_column="name",
                    target_key="department_id", lookup_key="id")
    if target_dir is None:
        return filled
    dept_path, staff_path = f"{target_dir}/departments", f"{target_dir}/employees"
    depts.write.mode("overwrite").parquet(dept_path)
    filled.write.mode("overwrite").parquet(staff_path)
    catalog.compact(spark, dept_path)
    catalog.compact(spark, staff_path)
    return spark.read.schema(filled.schema).parquet(staff_path)


def ledger_bulk(spark: SparkSession, rows: int, seed: int = 0, first: int = 1,
                as_of=specs.DEFAULT_AS_OF, num_partitions: int | None = None) -> DataFrame:
    return generate(spark, specs.ledger_bulk_spec(as_of), rows, seed, first=first,
                    num_partitions=num_partitions)


def ledger_realistic(spark: SparkSession, names: DataFrame, rows: int, seed: int = 0,
                     as_of=specs.DEFAULT_AS_OF) -> DataFrame:
    """Realistic ledger rows (first 50 columns) with dictionary person names."""
    spec = specs.ledger_realistic_spec(as_of)
    df = generate(spark, spec, rows, seed, keep_row_number=True)
    picks = [("first_name", "first", "ru"), ("last_name", "last", "ru"),
             ("first_name_latin", "first", "en"), ("last_name_latin", "last", "en")]
    for col, kind, lang in picks:
        slice_ = names.where((F.col("kind") == kind) & (F.col("lang") == lang))
        df = pick_from_dictionary(df, slice_, "name", "name_id", seed, f"realistic.{col}", "_name")
        keep = keeps_value(spec, spec.column(col), seed)
        df = df.withColumn(col, F.when(keep, F.col("_name"))).drop("_name")
    return df.select(*[c.name for c in spec.columns])


def ledger_dense(spark: SparkSession, names: DataFrame, rows: int, seed: int = 0,
                 as_of=specs.DEFAULT_AS_OF) -> DataFrame:
    """The dense ledger scenario: no NULLs, float amount, English dictionary names."""
    spec = specs.ledger_dense_spec(as_of)
    df = generate(spark, spec, rows, seed, keep_row_number=True)
    picks = [("first_name", "first"), ("first_name_latin", "first"), ("last_name", "last"),
             ("last_name_latin", "last")]
    for col, kind in picks:
        slice_ = names.where((F.col("kind") == kind) & (F.col("lang") == "en"))
        df = pick_from_dictionary(df.drop(col), slice_, "name", "name_id", seed, f"dense.{col}", col)
    return df.select(*[c.name for c in spec.columns])


KEY_TABLE_COLUMNS = {name: name for name in ("id", "registrar_type_id", "registrar_id", "row", "amount")}


def split_write(spark: SparkSession, rows: int, seed: int, batch_id: str, narrow_target: str | None = None,
                wide_target: str | None = None, as_of=specs.DEFAULT_AS_OF, spec: TableSpec | None = None,
                narrow_columns: dict[str, str] | None = None,
                wide_columns: dict[str, str | ColumnSpec] | None = None) -> tuple[DataFrame, DataFrame]:
    """One generated spec (the ledger's by default) written to a narrow key table and a wide detail table.

    ``narrow_columns`` and ``wide_columns`` map each column of a table to the spec's column that fills it.
    A ``ColumnSpec`` in ``wide_columns`` is generated for that table alone. Both tables are projections of
    one deterministic DataFrame, so shared columns hold equal values; the narrow rows carry their number
    ``n`` and ``batch_id``.
    """
    spec = spec or specs.ledger_bulk_spec(as_of)
    wide_columns = wide_columns or {name: name for name in LEDGER_FIELDS}
    own = {name: replace(source, name=f"_own_{name}") for name, source in wide_columns.items() if isinstance(source, ColumnSpec)}
    whole = TableSpec(spec.name, (*spec.columns, *own.values()))
    rows_df = generate(spark, whole, rows, seed, keep_row_number=True)
    narrow = rows_df.select(F.col(ROW_KEY).alias("n"), F.lit(batch_id).alias("batch_id"), *[
        F.col(source).alias(name) for name, source in (narrow_columns or KEY_TABLE_COLUMNS).items()])
    wide = rows_df.select(*[F.col(own[name].name if name in own else source).alias(name) for name, source in wide_columns.items()])
    if narrow_target:
        narrow.write.mode("append").parquet(narrow_target)
    if wide_target:
        wide.write.mode("append").parquet(wide_target)
    return narrow, wide


def complete_records(records: DataFrame, seed: int, key: str, supplied: list[str],
                     as_of=specs.DEFAULT_AS_OF, overrides: dict | None = None) -> DataFrame:
    """Full ledger rows from partial records: supplied fields copied, the rest generated.

    Draws are keyed on ``key`` (a unique input column), so generated values
    do not depend on partitioning. ``overrides`` maps ledger columns to input
    columns or generators.
    """
    bulk = specs.ledger_bulk_spec(as_of)
    generators = {name: FromInput(name) for name in supplied}
    generators.update(overrides or {})
    cols = []
    for c in bulk.columns:
        g = generators.get(c.name, c.generator)
        if c.name in generators:
            cols.append(ColumnSpec(c.name, c.type, g, False, 0.0))
        else:
            cols.append(c)
    spec = TableSpec("completed", tuple(cols))
    return apply_spec(records, spec, seed, key=key, keep=[key])


def aligned_generate(spark: SparkSession, staged: DataFrame, rows: int, seed: int = 0,
                     as_of=specs.DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows 1..rows whose key fields and amount come from staged row n (by request_id order).

    Generating directly over the numbered staged rows is the row-number
    inner join without its shuffle: rows with n beyond the staged count are
    not produced.
    """
    numbered = with_row_number(staged, ["request_id"], "n").where(F.col("n") <= rows)
    supplied = ["registrar_type_id", "registrar_id", "row", "amount"]
    base = numbered.select("n", *supplied)
    out = complete_records(base, seed, "n", supplied, as_of)
    return out.select("n", *LEDGER_FIELDS)


def key_reuse(requests: DataFrame, seed: int = 0, reuse_probability: float = 0.1,
              pool: DataFrame | None = None, pool_column: str = "profile_id") -> DataFrame:
    """Profile ids for requests in request_id order: reuse an earlier one with a probability, else mint.

    A reusing row points at a uniformly drawn earlier row (or pool entry);
    chains of reuse are resolved by pointer jumping, each round a join on the
    row number, until every pointer reaches a minting row or the pool.
    """
    checkpoint_root(requests.sparkSession)
    rows = with_row_number(requests.select("request_id"), ["request_id"], "_n")
    pool_size = 0
    pool_idx = None
    if pool is not None:
        pool_idx = with_row_number(pool.select(pool_column), [pool_column], "_p")
        pool_size = pool.count()
    scope = "key_reuse"
    n = F.col("_n")
    candidates = F.lit(pool_size) + n - F.lit(1)
    reuse = (candidates > 0) & (draws.uniform(seed, scope, "reuse", "_n") < F.lit(float(reuse_probability)))
    target = F.floor(draws.uniform(seed, scope, "target", "_n") * candidates).cast("long") + F.lit(1)
    base = rows.select(
        "request_id", "_n",
        F.when(reuse, target).alias("_target"),
        draws.uuid4(seed, scope, "mint", "_n").alias("_minted_id"),
    ).checkpoint()
    # _ptr: a row number (> 0) or a pool position (stored as -p) the profile comes from.
    ptr = F.when(F.col("_target").isNull(), F.col("_n")) \
        .when(F.col("_target") <= pool_size, -F.col("_target")) \
        .otherwise(F.col("_target") - F.lit(pool_size))
    state = base.select("_n", ptr.alias("_ptr"), F.col("_target").isNull().alias("_mint")).checkpoint()
    while True:
        target_state = state.select(F.col("_n").alias("_t_n"), F.col("_ptr").alias("_t_ptr"),
                                    F.col("_mint").alias("_t_mint"))
        joined = state.join(target_state, F.col("_ptr") == F.col("_t_n"), "left")
        needs_jump = (F.col("_ptr") > 0) & ~F.coalesce(F.col("_t_mint"), F.lit(True))
        if joined.where(needs_jump).limit(1).count() == 0:
            break
        state = joined.select(
            "_n", F.when(needs_jump, F.col("_t_ptr")).otherwise(F.col("_ptr")).alias("_ptr"),
            "_mint").checkpoint()
    origin = base.select(F.col("_n").alias("_ptr"), "_minted_id")
    resolved = base.select("request_id", "_n", F.col("_target").isNull().alias("minted")).join(
        state.select("_n", "_ptr"), "_n").join(origin, "_ptr", "left")
    profile = F.col("_minted_id")
    if pool_idx is not None:
        resolved = resolved.join(
            pool_idx.select((-F.col("_p")).alias("_ptr"), F.col(pool_column).alias("_pool_id")), "_ptr", "left")
        profile = F.coalesce(F.col("_minted_id"), F.col("_pool_id"))
    return resolved.select("request_id", profile.alias("profile_id"), "minted")


def checked_generation(spark: SparkSession, rows: int, batch_size: int = 100_000, seed: int = 0,
                       as_of=specs.DEFAULT_AS_OF, first: int = 1,
                       least_amount: int = 0) -> tuple[DataFrame, int | None]:
    """Generated ledger rows with batch numbers and bulk key hashes, and the first rejected batch.

    A batch is rejected when a hash repeats inside it, was claimed by an
    earlier batch, or an amount is negative; the run stops at the first
    rejected batch. Returns the committed rows (id, batch_no, key_hash plus
    all ledger columns) and that batch number (None when all pass).

    One pass over the key columns finds the rejected batch before any row is
    written: hashes are counted, and only the repeated ones, few if any, are
    traced back to their batches.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    gen = generate(spark, specs.ledger_checked_spec(least_amount, as_of), rows, seed, first=first,
                   keep_row_number=True)
    gen = gen.withColumn("batch_no", F.floor((F.col(ROW_KEY) - F.lit(first)) / F.lit(batch_size)).cast("long"))
    gen = gen.withColumn("key_hash", bulk_key_hash())
    first_bad = first_rejected_batch(gen)
    committed = gen if first_bad is None else gen.where(F.col("batch_no") < F.lit(int(first_bad)))
    return committed.drop(ROW_KEY), first_bad


def first_rejected_batch(rows: DataFrame) -> int | None:
    """The least ``batch_no`` with a negative amount or a ``key_hash`` repeated in it or from an earlier one."""
    repeated = rows.groupBy("key_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    per_batch = (rows.select("key_hash", "batch_no").join(repeated, "key_hash")
                 .groupBy("key_hash", "batch_no").agg(F.count(F.lit(1)).alias("_in_batch")))
    first = per_batch.groupBy("key_hash").agg(F.min("batch_no").alias("_first_batch"))
    clash = per_batch.join(first, "key_hash").where(
        (F.col("_in_batch") > 1) | (F.col("_first_batch") < F.col("batch_no"))).select("batch_no")
    return clash.unionByName(rows.where(F.col("amount") < 0).select("batch_no")).agg(F.min("batch_no")).first()[0]


@dataclass
class GenerateStep:
    """Append ``rows`` rows of ``spec``; a table that exists is continued."""

    table: str
    spec: TableSpec
    rows: int


@dataclass
class AppendStep:
    """Append the rows that ``make`` builds from the scenario's tables as they stand by then."""

    table: str
    make: Callable[[Callable[[str], DataFrame]], DataFrame]


@dataclass
class TransformStep:
    """Apply transformation batches; lookups may name any table of the scenario."""

    table: str
    batches: list = field(default_factory=list)


def run_scenario(spark: SparkSession, steps: list, seed: int, target_dir: str,
                 lookups: dict | None = None) -> DataFrame:
    """Run steps in order over the tables in ``target_dir``; write each touched table once, then compact.

    Tables are composed lazily by name, so each step sees what earlier ones
    did, also when it looks up another table. All new contents are staged
    before the first table changes. A table that only grew gets its new rows
    appended; a transformed one is replaced. Returns one row per step: step,
    table, kind, rows (added, or held by the transformed table),
    batches_applied.
    """
    tables: dict[str, DataFrame] = dict(lookups or {})
    grown: dict[str, list] = {}
    replaced = set()
    results = []

    def table(name: str) -> DataFrame:
        if name not in tables:
            tables[name] = read_files(spark, f"{target_dir}/{name}")
        return tables[name]

    def exists(name: str) -> bool:
        return name in tables or catalog.path_exists(spark, f"{target_dir}/{name}")

    for i, step in enumerate(steps, start=1):
        if isinstance(step, (GenerateStep, AppendStep)):
            held = table(step.table) if exists(step.table) else None
            if isinstance(step, AppendStep):
                new = step.make(table)
            elif held is None:
                new = generate(spark, step.spec, step.rows, seed)
            else:
                new = continued(spark, step.spec, held, step.rows, seed)
            # Written once: later steps read these rows again.
            new = catalog.stage(spark, new if held is None else catalog.conform(new, held.schema), "scenario_rows")
            tables[step.table] = new if held is None else held.unionByName(new)
            grown.setdefault(step.table, []).append(new)
            results.append((i, step.table, "generate", new.count(), 0))
        elif isinstance(step, TransformStep):
            sides = {t.from_table: table(t.from_table) for batch in step.batches for t in batch
                     if isinstance(t, Lookup)}
            tables[step.table], applied = apply_batches(table(step.table), step.batches, seed,
                                                        key="id", lookups=sides)
            replaced.add(step.table)
            results.append((i, step.table, "transform", None, applied))
        else:
            raise TypeError(f"unknown step {step!r}")
    staged = {name: catalog.stage(spark, tables[name], "scenario") for name in sorted(replaced)}
    for name, rows in staged.items():
        rows.write.mode("overwrite").parquet(f"{target_dir}/{name}")
    for name in grown.keys() - replaced:
        for rows in grown[name]:
            append_files(rows, f"{target_dir}/{name}")
    for name in grown.keys() | replaced:
        catalog.compact(spark, f"{target_dir}/{name}")
    counts = {name: rows.count() for name, rows in staged.items()}
    rows = [(i, t, k, counts[t] if n is None else n, a) for i, t, k, n, a in results]
    return spark.createDataFrame(rows, "step int, table string, kind string, rows bigint, batches_applied int")


def grow_staff(spark: SparkSession, names: DataFrame, target_dir: str, new_departments: int, new_employees: int,
               seed: int = 0, as_of=specs.DEFAULT_AS_OF) -> DataFrame:
    """Append departments and employees to the tables in ``target_dir``, then name every department.

    New ids continue after each table's greatest. New employees join any
    department, old or new, and every employee's department name is looked up
    in the grown table (NULL where there is no such department). Returns the
    scenario's report.
    """
    def more_departments(table):
        return resume_sequence(spark, specs.departments_spec(), table("departments"), new_departments, seed)

    def more_employees(table):
        last = table("employees").agg(F.max("id")).first()[0] or 0
        staff = employees(spark, names, new_employees, seed, as_of=as_of, first_id=int(last) + 1)
        ids = table("departments").select("id", F.col("id").alias("_department"))
        return pick_from_dictionary(staff.drop("department_id"), ids, "_department", "id", seed,
                                    "grow_staff.department_id", "department_id", key="id")

    return run_scenario(spark, [
        AppendStep("departments", more_departments),
        AppendStep("employees", more_employees),
        TransformStep("employees", [[Lookup("department_name", "departments", "name", "department_id", "id")]]),
    ], seed, target_dir)
