"""Table upkeep: create, ensure, truncate/drop, append, compact, analyze, size, JDBC.

Tables are Parquet, either registered in the session catalog or addressed by
path. Replacing a table's rows always goes through a staged copy written
under the shared checkpoint folder, because Spark cannot overwrite a path
that the same plan reads; Spark's own overwrite commit then swaps the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerforge.session import work_dir
from ledgerforge.sources.file_folders import (
    FILE_COLUMN, data_files, folder_of, merge_small_files, partition_names, path_exists, read_as_stored,
)
from ledgerforge.sources.schemas import INGEST_TABLES, LEDGER_COLUMNS, ledger_schema

# Files below this size are merged by ``compact``.
SMALL_FILE_BYTES = 10 * 1024 * 1024
# Sketches of 2**14 registers.
SKETCH_BITS = 14


def table_size(spark: SparkSession, path: str) -> DataFrame:
    """Bytes a table's data files occupy, and how many files there are."""
    return data_files(spark, path).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"))


def stage(spark: SparkSession, df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back (cuts lineage)."""
    target = work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def stage_and_replace(spark: SparkSession, df: DataFrame, path: str, partition_by: list | None = None) -> int:
    """Replace the table at ``path`` with ``df`` (which may read ``path``); returns the row count."""
    staged = stage(spark, df, "replace")
    writer = staged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return staged.count()


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def rewrite_partitions(spark: SparkSession, table: str, matching, change) -> int:
    """Apply a row change to a partitioned catalog table, touching only partitions it affects.

    ``matching`` maps the table to the rows the change concerns (a filter or
    a semi-join); ``change`` maps the rows of the affected partitions to their
    new rows. Those partitions are staged, written back with a dynamic
    partition overwrite, and the ones left without rows are dropped. Only the
    affected partitions are scanned for the rewrite (a semi-join on the
    partition columns). Returns the number of matching rows.
    """
    parts = partition_columns(spark, table)
    if not parts:
        raise ValueError(f"{table} is not partitioned")
    current = spark.table(table)
    hits = matching(current)
    matched = hits.count()
    if matched == 0:
        return 0
    affected = hits.select(*parts).distinct()
    keys = [F.col(p) for p in parts]
    in_affected = current.join(affected, [current[p].eqNullSafe(affected[p]) for p in parts], "left_semi")
    staged = stage(spark, change(in_affected).select(*current.columns), "rewrite_partitions")
    # One small row per partition: bounded by the table's partition count.
    before = {tuple(r) for r in affected.select(*keys).collect()}
    after = {tuple(r) for r in staged.select(*keys).distinct().collect()}
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        if after:
            staged.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    for values in sorted(before - after, key=str):
        spec = ", ".join(f"`{p}` = {_sql_literal(v)}" for p, v in zip(parts, values))
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
    return matched


def drop_path(spark: SparkSession, path: str) -> None:
    """Empty a path-addressed table by overwriting it with no rows of its own schema."""
    if path_exists(spark, path):
        schema = spark.read.parquet(path).schema
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def truncate_path(spark: SparkSession, path: str, schema: T.StructType) -> None:
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def compact(spark: SparkSession, path: str, threshold: int = SMALL_FILE_BYTES,
            partition_columns: list | None = None) -> DataFrame:
    """Merge small files per partition; rows and partition values are unchanged.

    In tables written by ``file_folders.append_files`` exactly the files under ``threshold`` are merged.
    Of other tables Spark can only replace whole folders, so those are rewritten where all files are
    small: by a dynamic partition overwrite from a staged copy. Large files are never touched, and a
    second run finds nothing to do. Returns one row per rewritten partition with its file counts before
    and after.
    """
    empty = spark.createDataFrame([], "partition string, files_before bigint, files_after bigint")
    if not path_exists(spark, path):
        return empty
    files = data_files(spark, path)
    if files.where(F.col("path").contains(f"/{FILE_COLUMN}=")).head(1):
        return merge_small_files(spark, path, threshold)
    folders = files.groupBy(folder_of("path").alias("partition")).agg(
        F.count("*").alias("files_before"), F.max("length").alias("largest"))
    todo = folders.where((F.col("files_before") > 1) & (F.col("largest") < threshold)).drop("largest").collect()
    if not todo:
        return empty
    parts = list(partition_columns) if partition_columns is not None else partition_names(path, todo[0]["partition"])
    affected = read_as_stored(spark, path, [row["partition"] for row in todo], parts) if parts else spark.read.parquet(path)
    staged = stage(spark, affected, "compact")
    if parts:
        staged.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *parts).parquet(path)
    else:
        staged.hint("rebalance").write.mode("overwrite").parquet(path)
    after = data_files(spark, path).groupBy(folder_of("path").alias("partition")).agg(F.count("*").alias("files_after"))
    return spark.createDataFrame(todo, "partition string, files_before bigint").join(after, "partition", "left")


def column_statistics(df: DataFrame) -> DataFrame:
    """Per column: rows, exact NULL count, approximate distinct count, exact min and max as text.

    One aggregate reads the table once. Distinct counts come from HyperLogLog sketches with a standard
    error below 1%, so they are within 5%. Columns that can't be ordered, and booleans, get no min or max.
    """
    unordered = (T.BooleanType, T.BinaryType, T.MapType, T.StructType, T.ArrayType, T.VariantType)
    aggregates, entries = [F.count(F.lit(1)).alias("rows")], []
    for place, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        # Sketches take numbers and text.
        value = column if isinstance(field.dataType, (T.IntegerType, T.LongType, T.StringType)) else column.cast("string")
        ends = [F.lit(None), F.lit(None)] if isinstance(field.dataType, unordered) else [F.min(column), F.max(column)]
        aggregates.append(F.struct(
            F.lit(field.name).alias("column"), F.count_if(column.isNull()).alias("nulls"),
            F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)).alias("distinct"),
            ends[0].cast("string").alias("min_value"), ends[1].cast("string").alias("max_value")).alias(f"_{place}"))
        entries.append(F.col(f"_{place}"))
    return df.agg(*aggregates).select("rows", F.explode(F.array(*entries)).alias("s")).select(
        "s.column", "rows", "s.nulls", F.coalesce("s.distinct", F.lit(0)).cast("long").alias("distinct"), "s.min_value", "s.max_value")


def analyze_table(spark: SparkSession, table: str) -> DataFrame:
    """Store column statistics in the catalog (``ANALYZE TABLE``) and return them per column."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    return column_statistics(spark.table(table))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table(spark: SparkSession, name: str, schema: T.StructType) -> bool:
    """Create an empty Parquet table if missing; returns True when this call created it."""
    if spark.catalog.tableExists(name):
        return False
    spark.catalog.createTable(name, schema=schema, source="parquet")
    return True


def create_ledger_table(spark: SparkSession, database: str, location: str | None = None) -> DataFrame:
    """Create the namespace and the empty ledger table if missing; describe its declared columns."""
    create_database(spark, database, location)
    create_table(spark, f"`{database}`.bonus_registry", ledger_schema())
    rows = [(i, name, dtype.simpleString(), not required)
            for i, (name, dtype, required) in enumerate(LEDGER_COLUMNS, start=1)]
    return spark.createDataFrame(rows, "position int, column string, type string, nullable boolean")


def ensure_tables(spark: SparkSession, database: str, tables: dict = INGEST_TABLES) -> DataFrame:
    """Report which ingest tables exist and create the missing ones with their schemas."""
    rows = []
    for name, schema in tables.items():
        full = f"`{database}`.{name}"
        existed = spark.catalog.tableExists(full)
        created = False if existed else create_table(spark, full, schema)
        rows.append((name, existed, created))
    return spark.createDataFrame(rows, "table_name string, existed boolean, created boolean")


def truncate_or_drop(spark: SparkSession, database: str, names: list, mode: str) -> DataFrame:
    """Empty (``truncate``) or remove (``drop``) named tables; missing ones are reported, not an error."""
    if mode not in ("truncate", "drop"):
        raise ValueError("mode must be 'truncate' or 'drop'")
    rows = []
    for name in names:
        full = f"`{database}`.{name}"
        if not spark.catalog.tableExists(full):
            rows.append((name, 0, False))
            continue
        held = spark.table(full).count()
        spark.sql(f"{'TRUNCATE TABLE' if mode == 'truncate' else 'DROP TABLE IF EXISTS'} {full}")
        rows.append((name, held, True))
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, existed boolean")


def conform(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Records cast to ``schema``: missing fields become NULL, unknown fields are an error."""
    known = {f.name for f in schema.fields}
    unknown = [c for c in records.columns if c not in known]
    if unknown:
        raise ValueError(f"unknown fields {unknown}")
    present = set(records.columns)
    return records.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def write_report(spark: SparkSession, path: str, **counts: int) -> None:
    """Write what a job did (named counts) as a one-row table."""
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} bigint" for name in counts)) \
        .write.mode("overwrite").parquet(path)


def append_rows(spark: SparkSession, records: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Append records typed to the table's schema; returns the table after the append."""
    schema = schema or ledger_schema()
    conform(records, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int = 256) -> None:
    """Save ``df`` as a catalog table bucketed and sorted by ``key``.

    Joins and aggregates on ``key`` then read the table's buckets in place:
    only the other side of a join is shuffled (into the same bucket count),
    which is how the key registry (all claims ever made) stays unshuffled
    when each load checks its new keys against it.
    """
    df.write.bucketBy(int(buckets), key).sortBy(key).format("parquet").saveAsTable(table)


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None) -> None:
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def jdbc_read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     ranges: int, properties: dict | None = None) -> DataFrame:
    """Read a table split into ``ranges`` parallel ranges of ``column``.

    Spark's range split leaves the first range open below and the last open
    above; NULL keys are added by the first range, so every row is read once.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=ranges, properties=properties or {})
