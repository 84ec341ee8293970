"""Parquet tables in which every file has a folder of its own, so that small files merge alone.

Spark replaces folders, not files. A table written with ``append_files`` therefore gets one more
partition level, ``written_file``, with a new value for each task of each append. Small files can then
be merged while large ones are neither read nor written, and appends need no knowledge of each other.

A merge is logged below ``_merges`` in the table's folder before anything changes. A run that stopped
halfway is undone or finished by the next one, so rows are neither lost nor doubled. One merge may run
at a time, and readers should not run beside it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_COLUMN = "written_file"
#: What a merged file should hold at least, as bytes of the files that go into it.
MERGED_BYTES = 256 * 1024 * 1024
_LOG_SCHEMA = "run string, state string, folder string"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; resolving the file source lists it without running a job."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return True
    except AnalysisException:
        return False


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet data file below ``path``: path and length (contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path"), F.col("length"))
    )


def folder_of(path: str) -> Column:
    """The folder of the file path in a column."""
    return F.regexp_extract(path, r"^(.*)/[^/]+$", 1)


def partition_names(table_path: str, folder: str) -> list[str]:
    """Partition column names read from a data folder below the table path (``k=v`` segments)."""
    root = table_path.split(":", 1)[-1].strip("/")
    rel = folder.split(":", 1)[-1].strip("/")
    rel = rel[len(root):] if rel.startswith(root) else rel
    return [seg.split("=", 1)[0] for seg in rel.split("/") if "=" in seg]


def read_as_stored(spark: SparkSession, path: str, folders: list[str], parts: list[str]) -> DataFrame:
    """Rows of some of a table's folders, with partition values as text, so that they are written back as they stand."""
    reader = spark.read.option("basePath", path)
    schema = T.StructType([T.StructField(field.name, T.StringType() if field.name in parts else field.dataType)
                           for field in reader.parquet(*folders).schema])
    return reader.schema(schema).parquet(*folders)


def append_files(rows: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Append rows, each file in a folder of its own below its partition.

    Rows are first brought together by partition, so that an append writes few files in each.
    A table that has files without such folders gets more of those, since Spark can't read a mixture.
    """
    spark = rows.sparkSession
    rows = rows.hint("rebalance", *partition_by) if partition_by else rows
    if path_exists(spark, path) and data_files(spark, path).where(~F.col("path").contains(f"/{FILE_COLUMN}=")).head(1):
        rows.write.mode("append").partitionBy(*partition_by).parquet(path)
        return
    name = F.concat_ws("-", F.lit(uuid.uuid4().hex), F.spark_partition_id())
    rows.withColumn(FILE_COLUMN, name).write.mode("append").partitionBy(*partition_by, FILE_COLUMN).parquet(path)


def read_files(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table's rows, with the columns of ``schema`` if given, and without the names of their files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop(FILE_COLUMN)


def _log(spark: SparkSession, path: str, run: str, state: str, folders: list[str]) -> None:
    spark.createDataFrame([(run, state, folder) for folder in folders], _LOG_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{path}/_merges")


def _empty_folders(spark: SparkSession, folders: list[str]) -> None:
    """Overwrite folders of the table with no rows, which leaves no file in them."""
    nothing = spark.createDataFrame([], "value int, part int")

    def overwrite(folder: str) -> None:
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("part").parquet(folder)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(overwrite, folders))


def _recover(spark: SparkSession, path: str) -> None:
    """Finish a merge whose new files are complete; undo one that stopped earlier."""
    if not path_exists(spark, f"{path}/_merges"):
        return
    log = spark.read.schema(_LOG_SCHEMA).parquet(f"{path}/_merges")
    done = log.where("state = 'done'").select("run")
    for run, rows in groupby(sorted(log.join(done, "run", "left_anti").collect()), key=lambda row: row.run):
        folders = {state: [row.folder for row in own] for state, own in groupby(rows, key=lambda row: row.state)}
        new = data_files(spark, path).where(F.col("path").contains(f"/{FILE_COLUMN}={run}-")).select(folder_of("path"))
        _empty_folders(spark, folders["started"] if "merged" in folders else [row[0] for row in new.distinct().collect()])
        _log(spark, path, run, "done", [""])


def merge_small_files(spark: SparkSession, path: str, threshold: int) -> DataFrame:
    """Merge each partition's files under ``threshold`` bytes; larger files keep their name and content.

    Returns one row for each changed partition: ``partition, files_before, files_after``, counting
    only the files that were merged.
    """
    _recover(spark, path)
    small = data_files(spark, path).where(F.col("length") < threshold).select(
        F.regexp_extract("path", rf"^(.*?)/{FILE_COLUMN}=", 1).alias("partition"), folder_of("path").alias("folder"), "length")
    # A power of two, so that partitions of all sizes are written in a few jobs.
    slices = F.pow(F.lit(2), F.floor(F.log2(F.greatest(F.lit(1), F.sum("length") / max(MERGED_BYTES, 2 * threshold)))))
    sizes = small.groupBy("partition").agg(F.count("*").alias("files_before"), slices.cast("long").alias("files_after"))
    chosen = small.join(sizes.where("files_before > 1"), "partition").select(
        "files_after", "folder", "partition", "files_before").collect()
    if chosen:
        run, folders = uuid.uuid4().hex, [row.folder for row in chosen]
        _log(spark, path, run, "started", folders)
        for count, rows in groupby(sorted(chosen), key=lambda row: row.files_after):
            _write_merged(spark, path, f"{run}-{count}", [row.folder for row in rows], count)
        _log(spark, path, run, "merged", [""])
        _empty_folders(spark, folders)
        _log(spark, path, run, "done", [""])
    report = {(row.partition, row.files_before, row.files_after) for row in chosen}
    return spark.createDataFrame(sorted(report), "partition string, files_before bigint, files_after bigint")


def _write_merged(spark: SparkSession, path: str, name: str, folders: list[str], files: int) -> None:
    """Append the rows of ``folders`` again, each partition in at most that many files."""
    parts = [part for part in partition_names(path, folders[0]) if part != FILE_COLUMN]
    rows = read_as_stored(spark, path, folders, parts).drop(FILE_COLUMN)
    place = F.pmod(F.xxhash64(*[column for column in rows.columns if column not in parts]), F.lit(files))
    named = rows.withColumn(FILE_COLUMN, F.concat_ws("-", F.lit(name), place))
    named.repartition(*parts, FILE_COLUMN).write.mode("append").partitionBy(*parts, FILE_COLUMN).parquet(path)
