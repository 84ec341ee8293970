"""Runnable generation and corruption jobs over a folder of tables.

Each ``*_job(spark, folder)`` sizes its run from the tables in ``folder``
(so the work grows with them), writes what the job writes into a fresh
folder under the shared checkpoint root, and returns the written result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.generators import ColumnSpec, Expression, Sequence, TableSpec
from ledgerforge.functions.payload import whole_seconds_ntz
from ledgerforge.operators import layouts
from ledgerforge.operators import parameters as params
from ledgerforge.operators import transforms as X
from ledgerforge.plans import scenarios as S
from ledgerforge.plans import specs
from ledgerforge.session import work_dir
from ledgerforge.sources import catalog
from ledgerforge.sources.schemas import LEDGER_FIELDS
from ledgerforge.sources.tables import read_ledger, read_table

SEED = 42


def _rows(spark: SparkSession, folder: str, table: str) -> int:
    return read_table(spark, folder, table).count()


def generate_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The test spec generated with as many rows as the people table, appended and compacted."""
    target = work_dir(spark, "generate_table") + "/test_samples"
    return S.generate_table(spark, specs.sample_spec(), _rows(spark, folder, "people"), SEED, target=target)


def generate_batched_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder, "people")
    target = work_dir(spark, "generate_batched") + "/test_samples"
    return S.generate_batched(spark, specs.sample_spec(), rows, max(1, rows // 7), SEED, target)


def people_spec(as_of=specs.DEFAULT_AS_OF) -> TableSpec:
    """A people table spec: id sequence, hex names, an empty email, score, status, created_at."""
    return TableSpec("people", (
        ColumnSpec("id", "bigint", Sequence()),
        ColumnSpec("first_name", "string", specs.RandomString(6)),
        ColumnSpec("last_name", "string", specs.RandomString(8)),
        ColumnSpec("email", "string", specs.Constant("")),
        ColumnSpec("score", "double", specs.RandomFloat(0, 100, 2)),
        ColumnSpec("status", "string", specs.Choice(specs.STATUSES)),
        ColumnSpec("created_at", "timestamp_ntz", specs.past(as_of)),
    ))


def resume_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append a tenth more rows to a copy of people, continuing its id sequence."""
    people = read_table(spark, folder, "people")
    target = work_dir(spark, "resume_sequence") + "/people"
    people.write.parquet(target)
    existing = spark.read.parquet(target)
    extra = max(1, existing.count() // 10)
    new_rows = S.resume_sequence(spark, people_spec(), existing, extra, SEED)
    new_rows.select(*existing.columns).write.mode("append").parquet(target)
    return spark.read.parquet(target).join(
        new_rows.select("id"), "id", "left_semi").select("id")


def choice_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    names = read_table(spark, folder, "name_dictionary")
    return S.choose_names(spark, names, _rows(spark, folder, "people"), SEED, "first", "ru")


def key_reuse_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.key_reuse(read_table(spark, folder, "write_requests"), SEED)


def scenario_simple_job(spark: SparkSession, folder: str) -> DataFrame:
    target = work_dir(spark, "scenario_simple") + "/simple"
    return S.generate_table(spark, specs.simple_spec(), _rows(spark, folder, "people"), SEED, target=target)


def scenario_names_job(spark: SparkSession, folder: str) -> DataFrame:
    names = read_table(spark, folder, "name_dictionary")
    people = S.people_with_names(spark, names, _rows(spark, folder, "people"), "ru", SEED)
    target = work_dir(spark, "scenario_names") + "/people"
    people.write.parquet(target)
    return spark.read.schema(people.schema).parquet(target)


def scenario_lookup_demo_job(spark: SparkSession, folder: str) -> DataFrame:
    names = read_table(spark, folder, "name_dictionary")
    return S.scenario_lookup_demo(spark, names, _rows(spark, folder, "employees"), SEED,
                                  target_dir=work_dir(spark, "scenario_lookup_demo"))


def ledger_bulk_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """As many bulk rows as the ledger holds, in batches, into a ledger bucketed by profile."""
    rows = _rows(spark, folder, "bonus_registry")
    target = work_dir(spark, "ledger_bulk_load") + "/bonus_registry"
    batch = max(1, rows // 4)
    for _, first, last in S.batch_bounds(rows, batch):
        part = S.ledger_bulk(spark, last - first + 1, SEED, first=first)
        layouts.write_layout(part, target, "bucket32", mode="append")
    catalog.compact(spark, target)
    return layouts.read_layout(spark, target, "bucket32").select(*LEDGER_FIELDS)


def ledger_realistic_job(spark: SparkSession, folder: str) -> DataFrame:
    names = read_table(spark, folder, "name_dictionary")
    return S.ledger_realistic(spark, names, _rows(spark, folder, "bonus_registry"), SEED)


def ledger_dense_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dense ledger scenario sized by the ledger's row count, written once."""
    names = read_table(spark, folder, "name_dictionary")
    dense = S.ledger_dense(spark, names, _rows(spark, folder, "bonus_registry"), SEED)
    target = work_dir(spark, "ledger_dense") + "/bonus_registry_dense"
    dense.write.parquet(target)
    return spark.read.schema(dense.schema).parquet(target)


def split_write_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "split_write")
    narrow, _ = S.split_write(spark, _rows(spark, folder, "bonus_registry"), SEED, "batch-1",
                              narrow_target=f"{base}/narrow", wide_target=f"{base}/wide")
    return spark.read.schema(narrow.schema).parquet(f"{base}/narrow")


def aligned_generate_job(spark: SparkSession, folder: str) -> DataFrame:
    staged = read_table(spark, folder, "write_requests")
    out = S.aligned_generate(spark, staged, staged.count(), SEED)
    target = work_dir(spark, "aligned_generate") + "/bonus_registry"
    out.write.parquet(target)
    return spark.read.schema(out.schema).parquet(target)


def complete_records_job(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_table(spark, folder, "write_requests")
    supplied = ["registrar_type_id", "registrar_id", "row", "amount", "bs_profile_id",
                "accounted_for_bs_profile_id", "bonus_type_id"]
    overrides = {
        "created_at": Expression("received_at"),
    }
    base = requests.select("request_id", "received_at", *supplied)
    out = S.complete_records(base, SEED, "request_id", supplied, overrides=overrides)
    # Delivered 1..60 whole seconds after the write was made.
    lag = F.pmod(F.xxhash64(F.lit(SEED), F.lit("complete.ingest_lag"), F.col("request_id")), F.lit(60)) + 1
    return out.withColumn("ingested_at", F.timestamp_add("SECOND", lag.cast("long"),
                                                          whole_seconds_ntz(F.col("created_at")))) \
        .select("request_id", *LEDGER_FIELDS)


def checked_generation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Checked ledger generation (ledger, key and amount tables) sized by the ledger's row count."""
    committed, _ = S.checked_generation(spark, _rows(spark, folder, "bonus_registry"), seed=SEED)
    base = work_dir(spark, "ledger_checked_generation")
    committed.select(*LEDGER_FIELDS).write.parquet(f"{base}/bonus_registry")
    committed.select(F.col("id").alias("id"), F.lit("registrar_unique").alias("name_of_uniqueness"),
                     F.col("key_hash").alias("key_fields_hash"), F.col("created_at"),
                     F.concat(F.lit("batch-"), F.col("batch_no")).alias("saga_id")) \
        .write.parquet(f"{base}/key_registry")
    committed.select("id", F.col("amount").cast("decimal(20,2)").alias("amount"),
                     F.concat(F.lit("batch-"), F.col("batch_no")).alias("saga_id")) \
        .write.parquet(f"{base}/amount_checks")
    return spark.read.parquet(f"{base}/key_registry").select(
        "id", F.regexp_extract("saga_id", r"(\d+)$", 1).cast("long").alias("batch_no"),
        F.col("key_fields_hash").alias("key_hash"))


def run_scenario_job(spark: SparkSession, folder: str) -> DataFrame:
    """Generate users and orders, then label every user; each table is written once."""
    rows = _rows(spark, folder, "people")
    users = TableSpec("users", (
        ColumnSpec("id", "bigint", Sequence()),
        ColumnSpec("name", "string", specs.RandomString(8)),
        ColumnSpec("label", "string", specs.Constant("")),
    ))
    orders = TableSpec("orders", (
        ColumnSpec("id", "bigint", Sequence()),
        ColumnSpec("amount", "double", specs.RandomFloat(10, 100, 2)),
    ))
    steps = [
        S.GenerateStep("users", users, rows),
        S.GenerateStep("orders", orders, rows * 3),
        S.TransformStep("users", [[X.Template("label", "{name}-{id}")]]),
    ]
    return S.run_scenario(spark, steps, SEED, work_dir(spark, "run_scenario"))


def grow_staff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Double copies of the departments and employees tables and fill all department names."""
    base = work_dir(spark, "grow_staff")
    held = {}
    for name in ("departments", "employees"):
        table = read_table(spark, folder, name)
        table.write.parquet(f"{base}/{name}")
        held[name] = table.count()
    S.grow_staff(spark, read_table(spark, folder, "name_dictionary"), base, held["departments"],
                 held["employees"], SEED)
    return spark.read.parquet(f"{base}/employees")


PEOPLE_TEMPLATE = "{first_name}.{last_name}@example.com"


def corrupt_people(people: DataFrame, seed: int = SEED) -> tuple[DataFrame, int]:
    """Batch 1 fills emails from names; batch 2 swaps names (5%) and adds last-name typos (10%)."""
    batches = [
        [X.Template("email", PEOPLE_TEMPLATE, lowercase=True)],
        [X.Swap("first_name", "last_name", 0.05), X.Mutate("last_name", 0.1)],
    ]
    return X.apply_batches(people, batches, seed, key="id")


def corrupt_people_job(spark: SparkSession, folder: str) -> DataFrame:
    """Corrupt a copy of the people table and overwrite it with the result."""
    target = work_dir(spark, "corrupt_people") + "/people"
    read_table(spark, folder, "people").write.parquet(target)
    corrupted, _ = corrupt_people(spark.read.parquet(target))
    catalog.stage_and_replace(spark, corrupted, target)
    return spark.read.parquet(target).select("id", "first_name", "last_name", "email")


def template_job(spark: SparkSession, folder: str) -> DataFrame:
    people = read_table(spark, folder, "people")
    return people.withColumn("email", X.template_expr(PEOPLE_TEMPLATE, people.columns, lowercase=True))


def mutate_job(spark: SparkSession, folder: str) -> DataFrame:
    people = read_table(spark, folder, "people")
    return people.withColumn("last_name", X.mutate_expr("last_name", 0.1, ("replace", "delete", "insert"),
                                                         SEED, "mutate.last_name", F.col("id")))


def swap_job(spark: SparkSession, folder: str) -> DataFrame:
    people = read_table(spark, folder, "people")
    return X.swap_columns(people, "first_name", "last_name", 0.05, SEED, "swap.first_name.last_name", "id")


def lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill department names by lookup and rewrite a copy of the employees table."""
    employees = read_table(spark, folder, "employees")
    depts = read_table(spark, folder, "departments")
    filled = X.lookup(employees, depts, "department_name", "name", "department_id", "id")
    target = work_dir(spark, "transform_lookup") + "/employees"
    filled.write.parquet(target)
    return spark.read.schema(filled.schema).parquet(target)


def transform_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The corruption batches written once to a copy of people."""
    corrupted, applied = corrupt_people(read_table(spark, folder, "people"))
    base = work_dir(spark, "transform_batches")
    target = f"{base}/people"
    corrupted.write.parquet(target)
    catalog.write_report(spark, f"{base}/report", batches_applied=applied)
    return spark.read.schema(corrupted.schema).parquet(target)


def ledger_copy(spark: SparkSession, folder: str, purpose: str) -> str:
    target = work_dir(spark, purpose) + "/bonus_registry"
    read_ledger(spark, folder).write.parquet(target)
    return target


def bucketed_ledger_table(spark: SparkSession, folder: str, purpose: str) -> str:
    """A managed copy of the ledger partitioned into 32 profile buckets, in a fresh namespace."""
    db = f"lf_{purpose}_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, work_dir(spark, purpose))
    table = f"`{db}`.bonus_registry"
    ledger = layouts.with_layout_columns(read_ledger(spark, folder), "bucket32")
    ledger.write.partitionBy("bucket").format("parquet").saveAsTable(table)
    return table


def update_where_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cancel first-row debits in a bucketed copy of the ledger, rewriting only affected buckets."""
    table = bucketed_ledger_table(spark, folder, "update_where")
    predicate = (F.col("row") == 1) & (F.col("amount") < 0)
    assignments = {"cancelled": True, "date_to_cancelled": "2025-12-31 00:00:00"}
    updated = catalog.rewrite_partitions(spark, table, lambda rows: rows.where(predicate),
                                         lambda rows: X.update_where(rows, predicate, assignments))
    catalog.write_report(spark, work_dir(spark, "update_where") + "/report", rows_updated=updated)
    return spark.table(table).select(*LEDGER_FIELDS)


def delete_where_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the busiest profile's rows by id (all copies) from a bucketed copy of the ledger."""
    table = bucketed_ledger_table(spark, folder, "delete_where")
    ledger = spark.table(table)
    profile = params.first_value(params.profile_params(ledger, 1), "accounted_for_bs_profile_id")
    ids = catalog.stage(spark, ledger.where(F.col("accounted_for_bs_profile_id") == profile)
                        .select("id").distinct(), "delete_ids")
    deleted = catalog.rewrite_partitions(spark, table, lambda rows: rows.join(ids, "id", "left_semi"),
                                         lambda rows: X.delete_ids(rows, ids))
    catalog.write_report(spark, work_dir(spark, "delete_where") + "/report", rows_deleted=deleted)
    return spark.table(table).select(*LEDGER_FIELDS)


def append_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the ledger to a copy of itself as a supplied batch, typed to the ledger schema."""
    target = ledger_copy(spark, folder, "append_rows")
    return catalog.append_rows(spark, read_ledger(spark, folder), target)
