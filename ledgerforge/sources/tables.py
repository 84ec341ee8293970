"""Reading the project's Parquet tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are
lazy; filters and projections applied later reach the scan as pushed filters
and a pruned read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bonus_registry")


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a file stream over table ``name`` should look: (directory, file-name glob or None).

    A table stored as one file is streamed from its folder with a glob on its
    file name; a table stored as a directory of part files is streamed from
    that directory. Listing the table does not run a job.
    """
    path = table_path(folder, name)
    files = spark.read.format("binaryFile").load(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return folder, f"{name}.parquet"
    return path, None
