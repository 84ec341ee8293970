"""Runnable layout, upkeep and catalog jobs over a folder of tables.

Each job copies or writes what it needs under a fresh folder below the
shared checkpoint root (the input folder is only read) and returns the
resulting table or report.
"""

from __future__ import annotations

import re
import uuid
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators import constraints as C
from ledgerforge.operators import layouts as L
from ledgerforge.operators import sampling
from ledgerforge.operators import parameters as params
from ledgerforge.session import work_dir
from ledgerforge.sources import catalog
from ledgerforge.sources.file_folders import append_files
from ledgerforge.sources.schemas import LEDGER_FIELDS, ledger_schema
from ledgerforge.sources.tables import read_ledger, read_table, table_path

SEED = 42


def _layout_job(spark: SparkSession, folder: str, layout: str, extra: list[str]) -> DataFrame:
    target = work_dir(spark, f"layout_{layout}") + "/bonus_registry"
    L.write_layout(read_ledger(spark, folder), target, layout)
    return L.with_whole_prefix(L.read_layout(spark, target, layout)).select(*LEDGER_FIELDS, *extra)


def layout_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    return _layout_job(spark, folder, "bucket32", ["bucket"])


def layout_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return _layout_job(spark, folder, "month", ["month"])


def layout_truncate_job(spark: SparkSession, folder: str) -> DataFrame:
    return _layout_job(spark, folder, "prefix2", ["prefix"])


def layout_composite_job(spark: SparkSession, folder: str) -> DataFrame:
    return _layout_job(spark, folder, "month_prefix2", ["month", "prefix"])


def pruned_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest profile read from a bucketed copy, touching only its bucket."""
    ledger = read_ledger(spark, folder)
    profile = params.first_value(params.profile_params(ledger, 1), "accounted_for_bs_profile_id")
    target = work_dir(spark, "pruned_lookup") + "/bonus_registry"
    L.write_layout(ledger, target, "bucket32")
    return L.pruned_lookup(L.read_layout(spark, target, "bucket32"), "bucket32", profile)


def layout_sorted_job(spark: SparkSession, folder: str) -> DataFrame:
    target = work_dir(spark, "layout_sorted") + "/bonus_registry"
    L.sorted_write(read_ledger(spark, folder), target, "id")
    return spark.read.schema(ledger_schema()).parquet(target)


def relayout(spark: SparkSession, ledger: DataFrame, target: str, layout: str, progress: str,
             files_per_chunk: int = 64, max_chunks: int | None = None) -> DataFrame:
    """Copy every ledger row into ``layout``, resumable after a stop, reading each source file once.

    A chunk is a group of the ledger's files, fixed in a plan below ``progress`` when the copy begins.
    Each chunk overwrites a folder of its own and is then recorded. A resumed run skips recorded chunks
    and writes one that was cut short anew, so every row is there once. ``max_chunks`` stops a run early.
    """
    if not catalog.path_exists(spark, f"{progress}/plan"):
        # Without a host, file metadata writes one slash where inputFiles() writes three.
        files = sorted(re.sub("^([a-z0-9]+):///", r"\1:/", file) for file in ledger.inputFiles())
        planned = [(place // files_per_chunk, file) for place, file in enumerate(files)]
        spark.createDataFrame(planned, "chunk int, file string").coalesce(1).write.mode("overwrite").parquet(f"{progress}/plan")
    done = set()
    if catalog.path_exists(spark, f"{progress}/done"):
        done = {row.chunk for row in spark.read.schema("chunk int").parquet(f"{progress}/done").collect()}
    plan = spark.read.schema("chunk int, file string").parquet(f"{progress}/plan").orderBy("chunk").collect()
    waiting = [(chunk, [row.file for row in rows]) for chunk, rows in groupby(plan, key=lambda row: row.chunk) if chunk not in done]
    for chunk, files in waiting[:max_chunks]:
        L.write_layout(ledger.where(F.col("_metadata.file_path").isin(files)), f"{target}/chunk={chunk}", layout)
        spark.createDataFrame([(chunk,)], "chunk int").write.mode("append").parquet(f"{progress}/done")
    return L.read_layout(spark, target, layout).drop("chunk")


def ledger_relayout_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "ledger_relayout")
    layout = "month"
    copied = relayout(spark, read_ledger(spark, folder), f"{base}/bonus_registry", layout, f"{base}/_progress")
    return copied.select(*LEDGER_FIELDS, L.partition_label(layout).alias("partition"))


def compact_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger into a monthly table in several small appends, merge its small files and return its rows."""
    target = work_dir(spark, "compact_table") + "/bonus_registry"
    ledger = L.with_layout_columns(read_ledger(spark, folder), "month")
    for part in range(4):
        append_files(ledger.where(F.pmod(F.xxhash64("id"), F.lit(4)) == part), target, ["month"])
    catalog.compact(spark, target)
    return L.read_layout(spark, target, "month").select(*LEDGER_FIELDS)


def _database(spark: SparkSession, purpose: str) -> str:
    name = f"lf_{purpose}_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, name, work_dir(spark, purpose))
    return name


def analyze_table_job(spark: SparkSession, folder: str) -> DataFrame:
    db = _database(spark, "analyze")
    read_ledger(spark, folder).write.format("parquet").saveAsTable(f"`{db}`.bonus_registry")
    return catalog.analyze_table(spark, f"`{db}`.bonus_registry")


def table_size_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.table_size(spark, table_path(folder, "bonus_registry")).select(
        F.lit("bonus_registry").alias("table_name"), "files", "bytes")


def create_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create the ledger table in a fresh namespace; a second call leaves it as it is."""
    db = _database(spark, "create_table")
    catalog.create_ledger_table(spark, db)
    read_ledger(spark, folder).write.insertInto(f"`{db}`.bonus_registry")
    return catalog.create_ledger_table(spark, db)


def ensure_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the folder's ledger and outbox as existing tables, then ensure the rest exist."""
    db = _database(spark, "ensure_tables")
    for name in ("bonus_registry", "outbox"):
        spark.catalog.createTable(f"`{db}`.{name}", path=table_path(folder, name), source="parquet")
    return catalog.ensure_tables(spark, db)


def truncate_drop_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load three tables into a scratch namespace, truncate two and report a missing one."""
    db = _database(spark, "truncate_drop")
    for name in ("bonus_registry", "key_registry", "amount_checks"):
        read_table(spark, folder, name).write.format("parquet").saveAsTable(f"`{db}`.{name}")
    truncated = catalog.truncate_or_drop(spark, db, ["key_registry", "amount_checks", "saga_log"], "truncate")
    dropped = catalog.truncate_or_drop(spark, db, ["bonus_registry"], "drop")
    return truncated.unionByName(dropped)


def jdbc_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Departments written to an in-process Derby database and read back in four id ranges."""
    url = f"jdbc:derby:memory:lf{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    depts = read_table(spark, folder, "departments")
    catalog.jdbc_write(depts, url, "DEPARTMENTS", properties=props)
    back = catalog.jdbc_read_ranges(spark, url, "DEPARTMENTS", "ID", 1, max(2, depts.count()), 4, props)
    return back.select(F.col("ID").cast("bigint").alias("id"), F.col("NAME").cast("string").alias("name"),
                       F.col("BUDGET").cast("double").alias("budget"))


def ledger_dedupe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a copy of the ledger with one row per id (plus copy counts) and return it."""
    target = work_dir(spark, "ledger_dedupe") + "/bonus_registry"
    read_ledger(spark, folder).write.parquet(target)
    deduped = sampling.dedupe_replays(spark.read.schema(ledger_schema()).parquet(target))
    catalog.stage_and_replace(spark, deduped, target)
    return spark.read.parquet(target)


def rollback_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove rolled-back sagas' rows from copies of the side tables; report the removed rows."""
    base = work_dir(spark, "rollback_sagas")
    sagas = read_table(spark, folder, "saga_log")
    removed = []
    for name in ("key_registry", "amount_checks"):
        path = f"{base}/{name}"
        read_table(spark, folder, name).write.parquet(path)
        table = spark.read.parquet(path)
        kept, gone = C.rollback_split(sagas, table)
        gone = catalog.stage(spark, gone.select(F.lit(name).alias("source"), "id", "saga_id"), "rollback")
        catalog.stage_and_replace(spark, kept, path)
        removed.append(gone)
    return removed[0].unionByName(removed[1])


ALLOWED_SQL = ("SELECT", "INSERT", "UPDATE", "DELETE", "SHOW", "DESCRIBE", "EXPLAIN")


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run caller SQL whose first keyword is one of ``ALLOWED_SQL``."""
    words = text.strip().split(None, 1)
    if not words or words[0].upper() not in ALLOWED_SQL:
        raise ValueError(f"only {', '.join(ALLOWED_SQL)} statements are allowed")
    return spark.sql(text, args=args or {})


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def adhoc_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    register_views(spark, folder, ["bonus_registry"])
    return run_sql(spark, """
        SELECT bonus_type_id, count(*) AS rows, sum(CAST(amount AS BIGINT)) AS total
        FROM bonus_registry WHERE amount > :floor GROUP BY bonus_type_id""", {"floor": 0})


def scan_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.scan_preview(read_ledger(spark, folder), 100)


def sample_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_exact(read_ledger(spark, folder), 100, SEED)


def sample_percent_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_percent(read_ledger(spark, folder), 100, SEED)
