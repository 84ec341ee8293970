"""Packing of tokenised documents into fixed-length training sequences with little padding.

Documents are cut into full sequences and one shorter rest. Shortest-pack-first works on the
histogram of piece lengths alone, which has at most ``sequence_length`` entries whatever the size
of the corpus: lengths are placed longest first into the emptiest pattern that has room, and each
pattern counts how many sequences follow it. Pieces then find their place by their rank among
pieces of equal length. Ranks come from windows over hashed parts of a length, so a length that a
third of all pieces share is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.llm.storage import read_table, stored, text_slices
from ledgerforge.llm.tokens import text_encoder, tokenizer_file

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 0
ROWS_A_PART = 50_000


def token_pieces(docs: DataFrame, definition: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token ids of ``docs`` (``doc_id, text``) in pieces that fit a sequence.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). Each document ends with id 0, so a
    null or empty text is one piece of one id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    ending = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    step = 4 * sequence_length

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       encoder.encode(part.column("text").to_pylist())):
                    ids += ending
                    rows += [(doc_id, begin // 4, len(ids) // 4, ids[begin:begin + step])
                             for begin in range(0, len(ids), step)]
                doc_ids, starts, totals, ids = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                    "length": pa.array([len(one) // 4 for one in ids], pa.int64()),
                    "doc_tokens": pa.array(totals, pa.int64()), "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack_lengths(histogram: dict[int, int], sequence_length: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first over a length histogram.

    Returns slots ``(length, first_rank, last_rank, sequence, offset)``: pieces of that length and
    of these ranks lie at ``offset`` in the sequences from ``sequence`` on, one in each.
    """
    groups: list[tuple[int, int, list[tuple[int, int]]]] = []
    heap: list[tuple[int, int, int, tuple]] = []
    serial = 0
    for length in sorted(histogram, reverse=True):
        left, waiting = histogram[length], []
        while left:
            if heap and heap[0][0] + length <= sequence_length:
                used, _, count, pattern = heapq.heappop(heap)
                if count > left:
                    serial += 1
                    heapq.heappush(heap, (used, serial, count - left, pattern))
                    count = left
            else:
                used, count, pattern = 0, left, ()
            serial += 1
            waiting.append((used + length, serial, count, (*pattern, length)))
            left -= count
            if left and not (heap and heap[0][0] + length <= sequence_length):
                while waiting:
                    heapq.heappush(heap, waiting.pop())
        for group in waiting:
            heapq.heappush(heap, group)
    slots, ranks, sequence = [], dict.fromkeys(histogram, 0), 0
    for used, _, count, pattern in sorted(heap, key=lambda group: group[1]):
        offset = 0
        for length in pattern:
            slots.append((length, ranks[length], ranks[length] + count - 1, sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return slots


def place_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` (a stored table with ``doc_id, start, length``) with ``sequence_id`` and ``offset``.

    All other columns pass through. Pieces of one length are told apart by ``doc_id`` and
    ``start``; which of several equal rows gets which place doesn't matter.
    """
    spark = pieces.sparkSession
    parts = 1 + pieces.count() // ROWS_A_PART
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    counts = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("earlier", F.coalesce(F.sum("count").over(before), F.lit(0))), "length-counts")
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(pack_lengths(histogram, sequence_length),
                                  "length long, first_rank long, last_rank long, sequence long, offset long")
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    ranked = dealt.withColumn("own", F.row_number().over(within) - 1).join(
        counts.drop("count"), ["length", "part"]).withColumn("rank", F.col("earlier") + F.col("own"))
    return ranked.join(F.broadcast(slots), ["length"]).where("rank BETWEEN first_rank AND last_rank").select(
        *pieces.columns, (F.col("sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Every piece of every document with its checksum and its place in a training sequence."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_folder))
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return place_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_documents(read_table(spark, folder, "documents"))
