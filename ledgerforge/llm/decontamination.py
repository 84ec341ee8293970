"""Benchmark passages in training documents, found by spaced-seed hashing.

Fixed masks over ``SPAN`` words hash some positions and ignore the others, so a window still meets
its benchmark item when ignored words were replaced. Document windows are first tested against a
Bloom filter of all benchmark windows; those that pass are joined on their hash. Around each hit the
words are compared one by one: an overlap is a stretch where at least four of five words agree, and
it counts if it holds ``LEAST_WORDS`` words, or the whole item if that is shorter.

Words are runs of letters and digits whose case doesn't matter. Items of ``LEAST_ITEM_WORDS`` to
``SPAN`` - 1 words are hashed whole and found where a document repeats all their words; still shorter
ones say too little and are left out. Null and empty texts have no overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.agreement import longest_agreement
from ledgerforge.llm.bit_filter import contained, filter_bits, rows_without_ids, seen_bits
from ledgerforge.llm.storage import read_table, stored, text_slices
from ledgerforge.llm.word_hashes import Words, mix, powers, split_words

#: Every choice of replaced words that leaves four of five leaves some window whole under one of these.
MASKS = (
    "1110010111", "1001111011", "1111101100", "1110101011", "0011011111", "1101001111", "1111110001",
    "1010111101", "0101111101", "1011100111", "1100111110", "0111110110", "1111011010", "0110101111",
    "0001111111", "0011111011", "0011111110", "0101110111", "0111011101",
)
SPAN = 10
LEAST_WORDS = 13
MISMATCH_COST = 4
LEAST_ITEM_WORDS = 5
#: Whole items that are too short for the masks.
SHORT_MASKS = tuple("1" * size for size in range(LEAST_ITEM_WORDS, SPAN))
_KEYS = powers(np.uint64(0xD6E8FEB86659FD93), SPAN + 1)[1:]


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash under a mask of each window that begins at a word."""
    found = np.full(max(0, len(words) - len(mask) + 1), int(mask, 2), np.uint64)
    for place, kept in enumerate(mask):
        if kept == "1":
            found += words[place:place + len(found)] * _KEYS[place]
    return mix(found)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch.column("text"), loose=True)
        for row, item in enumerate(batch.column("item_id").to_pylist()):
            own = words.hashes[words.first[row]:words.first[row + 1]]
            masks = MASKS if len(own) >= SPAN else [mask for mask in SHORT_MASKS if len(mask) == len(own)]
            hashes = [seed_hashes(own, mask) for mask in masks]
            size = sum(map(len, hashes))
            yield pa.RecordBatch.from_pydict({
                "item_id": pa.array([item] * size, pa.int64()),
                "hash": pa.array(np.concatenate([np.zeros(0, np.uint64), *hashes]).view(np.int64)),
                "at": pa.array(np.concatenate([np.zeros(0, np.int32), *[np.arange(len(part), dtype=np.int32) for part in hashes]])),
                "item_words": pa.array(([own.view(np.int64)] + [None] * size)[:size], pa.list_(pa.int64()))})


def _document_hits(words: Words, masks: list[str], packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that may be in the filter, by their first word: that word, its text and the hash."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for mask in masks:
        hashes = seed_hashes(words.hashes, mask)
        at = np.flatnonzero(contained(packed, hashes.view(np.int64)))
        owner = np.searchsorted(words.first, at, side="right") - 1
        inside = at + len(mask) <= words.first[owner + 1]
        found.append((at[inside], owner[inside], hashes[at[inside]]))
    at, owner, hashes = (np.concatenate(parts) for parts in zip(*found))
    order = np.argsort(at, kind="stable")
    return at[order], owner[order], hashes[order]


def _agreement(rows: pd.DataFrame) -> pd.DataFrame:
    """The longest overlap of each candidate: first word in the document, words and equal words."""
    found = []
    for words, begin, item, shift in zip(rows["words"], rows["begin"], rows["item_words"], rows["shift"]):
        low, high = max(0, begin - shift), min(len(item), begin - shift + len(words))
        own = words[low + shift - begin:high + shift - begin]
        equal = np.asarray(own) == np.asarray(item[low:high])
        start, end = longest_agreement(equal, MISMATCH_COST, min(LEAST_WORDS, len(item)))
        found.append((low + shift + start, end - start, int(equal[start:end].sum()), len(item)))
    return pd.DataFrame(found, columns=["first_word", "n_words", "n_equal", "item_length"])


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of ``docs`` (``doc_id, text``) with ``benchmark`` (``item_id, text``).

    Columns: ``doc_id``, ``item_id``, ``first_word`` (from 0, in the document), ``n_words``,
    ``n_equal`` and ``item_length``. A document without overlap has no row.
    """
    windows = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        _item_windows, "item_id long, hash long, at int, item_words array<long>"), "benchmark-windows")
    packed = seen_bits(windows.select("hash"), filter_bits(16 * windows.count()))
    shared = docs.sparkSession.sparkContext.broadcast(packed)
    short = windows.where(F.size("item_words") < SPAN).select(F.size("item_words").alias("size")).distinct().collect()
    masks = [*MASKS, *["1" * row["size"] for row in short]]

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part.column("text"), loose=True)
                at, owner, hashes = _document_hits(words, masks, shared.value)
                new = np.append(True, (owner[1:] != owner[:-1]) | (np.diff(at) > 2 * SPAN))[:len(at)]
                begins = np.flatnonzero(new)
                low = np.maximum(at[begins] - SPAN, words.first[owner[begins]])
                last = np.append(begins[1:], len(at))[:len(begins)] - 1
                high = np.minimum(at[last] + 2 * SPAN, words.first[owner[begins] + 1])
                base = words.first[owner[begins]]
                doc_ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids[owner[begins]], pa.int64(), from_pandas=True),
                    "begin": pa.array((low - base).astype(np.int32)),
                    "words": pa.array([words.hashes[a:b].view(np.int64) for a, b in zip(low, high)], pa.list_(pa.int64())),
                    "hashes": pa.array([hashes[a:b + 1].view(np.int64) for a, b in zip(begins, last)], pa.list_(pa.int64())),
                    "places": pa.array([(at[a:b + 1] - c).astype(np.int32) for a, b, c in zip(begins, last, base)],
                                       pa.list_(pa.int32()))})

    stretches = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        hits, "doc_id long, begin int, words array<long>, hashes array<long>, places array<int>"), "seed-hits")
    single = stretches.select("doc_id", "begin", F.explode(F.arrays_zip("hashes", "places")).alias("hit")).select(
        "doc_id", "begin", F.col("hit.hashes").alias("hash"), F.col("hit.places").alias("place"))
    candidates = single.join(windows.select("hash", "item_id", "at"), "hash").select(
        "doc_id", "begin", "item_id", (F.col("place") - F.col("at")).alias("shift")).distinct()
    items = windows.where("item_words IS NOT NULL").select("item_id", "item_words").dropDuplicates(["item_id"])
    compared = candidates.join(stretches.select("doc_id", "begin", "words"), ["doc_id", "begin"]).join(items, "item_id")

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield pd.concat([rows[["doc_id", "item_id"]].reset_index(drop=True), _agreement(rows)], axis=1)

    overlaps = compared.mapInPandas(
        verify, "doc_id long, item_id long, first_word int, n_words int, n_equal int, item_length int")
    return overlaps.where(F.col("n_words") >= F.least(F.lit(LEAST_WORDS), "item_length")).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged."""
    found = find_overlaps(docs, benchmark).select(F.col("doc_id").alias("id")).distinct()
    return rows_without_ids(docs, stored(found, "contaminated-documents"))


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in any document."""
    return find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
