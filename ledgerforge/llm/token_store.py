"""Token ids of a corpus in document order, stored as directly addressable codes.

A store is a Parquet table with one row for each shard of about ``SHARD_TOKENS`` ids. ``part`` and
``number`` order the shards, ``doc_ids`` and ``ends`` (little-endian 64-bit) say which ids belong to
which document, and ``code`` holds the ids (see ``coded_ids``). Documents are never split, so a
document longer than a shard has a shard of its own size.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.llm.coded_ids import CodedIds, encode_ids
from ledgerforge.llm.storage import read_table, stored, text_slices
from ledgerforge.llm.tokens import text_encoder, tokenizer_file

SHARD_TOKENS = 1_000_000
END_OF_DOCUMENT = 1
SHARD_SCHEMA = "part int, number int, n_tokens long, doc_ids array<long>, ends binary, code binary"


def encode_corpus(docs: DataFrame, definition: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Shards of the ids of ``docs`` (``doc_id, text``) in ascending ``doc_id`` order.

    Each document ends with id 1; a null or empty text has that id alone. Equal ``doc_id`` values
    lie together in any order, and rows without ``doc_id`` come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    ending = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def shard(number: int, doc_ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(one) // 4 for one in texts], dtype="<i8")
        code = encode_ids(np.frombuffer(b"".join(texts), "<u4"))
        return pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "number": pa.array([number], pa.int32()),
            "n_tokens": pa.array([int(ends[-1])], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "ends": pa.array([ends.tobytes()], pa.binary()), "code": pa.array([code], pa.binary())})

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        number, size, doc_ids, texts = 0, 0, [], []
        for batch in batches:
            for part in text_slices(batch, "text"):
                encoded = encoder.encode(part.column("text").to_pylist())
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    if doc_ids and size + len(ids) // 4 >= shard_tokens:
                        yield shard(number, doc_ids, texts)
                        number, size, doc_ids, texts = number + 1, 0, [], []
                    doc_ids.append(doc_id)
                    texts.append(ids + ending)
                    size += len(texts[-1]) // 4
        if doc_ids:
            yield shard(number, doc_ids, texts)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id").mapInArrow(shards, SHARD_SCHEMA))


def shard_starts(shards: DataFrame) -> DataFrame:
    """``part``, ``number``, ``n_tokens`` and ``begin`` (ids in all shards before it) of each shard."""
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    return stored(shards.select("part", "number", "n_tokens", inside.alias("earlier")).join(parts, "part").select(
        "part", "number", "n_tokens", (F.col("before") + F.col("earlier")).alias("begin")), "shard-starts")


def tokens_at(shards: DataFrame, starts: DataFrame, places: list[int]) -> dict[int, int]:
    """The ids at some places of a stored corpus, counted from 0; places outside it are left out.

    ``starts`` comes from ``shard_starts``. Only the shards that hold a place are read, and of those
    only the chunks of the wanted ids are decoded.
    """
    inside = F.filter(F.lit(places).cast("array<long>"), lambda place: (place >= F.col("begin")) & (
        place < F.col("begin") + F.col("n_tokens")))
    wanted = {(row.part, row.number): (row.begin, row.places) for row in starts.withColumn("places", inside).where(
        F.size("places") > 0).collect()}
    if not wanted:
        return {}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (begin, own), code = wanted[row["part"], row["number"]], CodedIds(row["code"])
                yield pa.RecordBatch.from_pydict({"place": pa.array(own, pa.int64()),
                                                  "id": pa.array([code[place - begin] for place in own], pa.int64())})

    holds = reduce(or_, [(F.col("part") == part) & (F.col("number") == number) for part, number in wanted])
    found = shards.where(holds).select("part", "number", "code").mapInArrow(read, "place long, id long")
    return {row.place: row.id for row in found.collect()}


def read_documents(shards: DataFrame, column: str, kind: str, pa_kind: pa.DataType,
                   compute: Callable[[np.ndarray], object]) -> DataFrame:
    """One row for each stored document: ``doc_id``, ``start``, ``n_tokens`` and ``column``.

    ``column`` holds ``compute(ids)`` on the document's decoded ids, with Spark type ``kind``.
    ``start`` counts the ids of all documents before it.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = CodedIds(row["code"]).all()
                ends = np.frombuffer(row["ends"], "<i8")
                begins = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "number": pa.array([row["number"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "inside": pa.array(begins), "n_tokens": pa.array(ends - begins),
                    column: pa.array([compute(ids[a:b]) for a, b in zip(begins, ends)], pa_kind)})

    begins = shard_starts(shards)
    found = shards.select("part", "number", "doc_ids", "ends", "code").mapInArrow(
        documents, f"part int, number int, doc_id long, inside long, n_tokens long, {column} {kind}")
    return found.join(begins.drop("n_tokens"), ["part", "number"]).select(
        "doc_id", (F.col("begin") + F.col("inside")).alias("start"), "n_tokens", column)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_store_report(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Store the ids of all documents, read the store back and describe each document from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    shards = stored(encode_corpus(docs, tokenizer_file("word_bpe_49k.json", tokenizer_folder)), "token-store")
    return read_documents(shards, "ids_crc32", "long", pa.int64(), ids_crc32)
