"""Bloom filters of bounded size over 64-bit hashes, and joins that shuffle only the rows they concern.

A filter has ``BITS_PER_ROW`` bits for each row up to ``MAX_FILTER_BITS`` (64 MB), which bounds what
reaches the driver and each executor. A too small filter only lets more rows through to the exact
join that always follows; it never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerforge.llm.storage import free_name

BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 29
SEGMENT_BITS = 1 << 17
#: So many hashes are sorted together; with fewer, a large filter's segments would each get a few places at a time.
SORTED_TOGETHER = 1 << 19


def filter_bits(rows: int, most: int = MAX_FILTER_BITS) -> int:
    """Filter size for a number of rows: a power of two."""
    return min(max(SEGMENT_BITS, 1 << (max(rows, 1) * BITS_PER_ROW - 1).bit_length()), most)


def filter_places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each 64-bit hash."""
    hashes = hashes.astype(np.int64, copy=False).view(np.uint64)
    mask = np.uint64(bits - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


def contained(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have both bits set."""
    found = np.ones(len(hashes), bool)
    for place in filter_places(hashes, len(packed) * 8):
        found &= (packed[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def _collected(segments: DataFrame, bits: int, segment_bits: int) -> np.ndarray:
    packed = np.zeros(bits // 8, np.uint8)
    for row in segments.collect():
        begin = row.segment * segment_bits // 8
        packed[begin:begin + segment_bits // 8] = np.frombuffer(row.bitmap, np.uint8)
    return packed


def seen_bits(hashes: DataFrame, bits: int) -> np.ndarray:
    """The filter (packed bits) of all hashes in the frame's only column."""
    name, size = hashes.columns[0], 1 << 15
    places = hashes.where(F.col(name).isNotNull()).select(F.explode(F.array(
        F.col(name).bitwiseAND(bits - 1), F.shiftrightunsigned(name, 32).bitwiseAND(bits - 1))).alias("place"))
    segments = places.groupBy(F.shiftright("place", 15).cast("int").alias("segment")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(size - 1)).alias("bitmap"))
    return _collected(segments, bits, size)


def repeated_bits(hashes: DataFrame, bits: int) -> np.ndarray:
    """The filter (packed bits) of places that two or more rows of the frame's only column set.

    Tasks send sorted bit places, a few bytes a row; the places of one segment meet in one task.
    """
    name = hashes.columns[0]

    def by_segment(parts: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate(filter_places(np.concatenate(parts), bits)))
        # Two of a place say as much as more of them.
        found = found[np.append([True, True], found[2:] != found[:-2])[:len(found)]]
        segments, begins = np.unique(found // np.uint64(SEGMENT_BITS), return_index=True)
        places = np.split((found % np.uint64(SEGMENT_BITS)).astype("<u4"), begins[1:])[:len(segments)]
        return pa.RecordBatch.from_pydict({
            "segment": pa.array(segments.astype(np.int32)),
            "places": pa.array([part.tobytes() for part in places], pa.binary())})

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch.column(name).to_numpy())
            rows += len(batch)
            if rows >= SORTED_TOGETHER:
                yield by_segment(waiting)
                waiting, rows = [], 0
        if rows:
            yield by_segment(waiting)

    def combine(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(SEGMENT_BITS, np.int64)
        for begin in range(0, len(group), 1 << 10):
            together = b"".join(group["places"].iloc[begin:begin + (1 << 10)])
            counts += np.bincount(np.frombuffer(together, "<u4"), minlength=SEGMENT_BITS)
        return pd.DataFrame({"segment": [key[0]], "bitmap": [np.packbits(counts > 1, bitorder="little").tobytes()]})

    return _collected(hashes.mapInArrow(places, "segment int, places binary").groupBy("segment").applyInPandas(
        combine, "segment int, bitmap binary"), bits, SEGMENT_BITS)


def may_contain(spark: SparkSession, packed: np.ndarray) -> Callable[[Column], Column]:
    """A column function that is true where a hash may be in the filter; false for null."""
    shared = spark.sparkContext.broadcast(packed)

    @pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(contained(shared.value, hashes.to_numpy()))

    return lambda column: F.when(column.isNull(), False).otherwise(test(F.coalesce(column, F.lit(0))))


def _id_test(rows: DataFrame, ids: DataFrame) -> Column:
    packed = seen_bits(ids.select(F.xxhash64(F.col("id").cast("long")).alias("hash")), filter_bits(ids.count()))
    return may_contain(rows.sparkSession, packed)(F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("long"))))


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` may be in ``ids`` (a stored table with a column ``id``), for a join to follow."""
    return rows.where(_id_test(rows, ids))


def rows_without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` isn't in ``ids`` (a stored table with a column ``id``), columns unchanged.

    Rows outside the filter pass straight through; only the others are shuffled and compared.
    """
    test, name = _id_test(rows, ids), free_name(rows, "removed_id")
    compared = rows.where(test).join(ids.select(F.col("id").alias(name)), F.col("doc_id") == F.col(name), "left_anti")
    return rows.where(~test).unionByName(compared)
