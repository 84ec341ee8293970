"""Intermediate tables in the shared checkpoint folder, and column names that never clash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerforge.session import work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the shared folder and read it back, which also cuts its lineage.

    A lost executor then costs a reread, not the work above. The folder stays for the readers
    of the returned frame; it belongs to ``spark.checkpoint.dir`` like any checkpoint.
    """
    path = f"{work_dir(frame.sparkSession, purpose)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of the frame has that name."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``max_bytes`` of text, and at least one row.

    Array work needs some tens of bytes for each byte of text; parts keep that bounded.
    """
    texts = batch.column(column).cast(pa.large_string())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + max_bytes, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield batch.slice(begin, end - begin)
        begin = end
