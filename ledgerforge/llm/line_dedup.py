"""Removal of repeated lines across a corpus, tolerating one edited character.

A line goes if an earlier line, by ``doc_id`` and then place, equals it. Lines of ``LEAST_CHARS`` characters
or more also go if one inserted, deleted or replaced character separates them; in shorter ones it often
makes another word. Empty lines always stay.

Equal lines meet by their hash. For near copies each line would emit the hash of every variant with one
character deleted; lines within one edit share such a variant. That is one key a character, so first a
cheap test finds the lines that can have a partner at all: one edit leaves the first or the second half
of a line as it was. Only those lines emit variants. They are made twice: first only to mark which bits
of a filter several lines set, then to shuffle those that may be shared. These are joined, and the edit
distance of each pair is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.bit_filter import contained, filter_bits, may_contain, repeated_bits, rows_with_ids, seen_bits
from ledgerforge.llm.storage import free_name, read_table, stored, text_slices
from ledgerforge.llm.word_hashes import mix, powers

LEAST_CHARS = 20
#: Where a line is; lines are earlier or later in this order.
PLACE = ["doc_id", "version", "line"]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class RunHashes:
    """Hashes of any run of characters, from running sums over the joined texts."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        self.sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(mix(self.codes.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(self.codes))[:len(self.codes)],
                  out=self.sums[1:])
        self.back = powers(_INVERSE, len(self.codes) + 2)

    def run(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[begin]) * self.back[begin]

    def without(self, begin: np.ndarray, place: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The run with the character at ``place`` left out."""
        return self.run(begin, place) + (self.sums[end] - self.sums[place + 1]) * self.back[begin + 1]


def _sized(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return mix(hashes + np.asarray(size).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every line that isn't empty, and half-line keys (else null) of those that near copies are sought for."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts = [text or "" for text in part.column("text").to_pylist()]
            runs = RunHashes("\n".join(texts))
            breaks = np.flatnonzero(runs.codes == 10)
            begin, end = np.append(0, breaks + 1), np.append(breaks, len(runs.codes))
            counts = np.array([text.count("\n") + 1 for text in texts])
            line = np.arange(len(begin)) - np.repeat(np.cumsum(counts) - counts, counts)
            filled = end > begin
            owner = np.repeat(np.arange(len(texts)), counts)[filled]
            begin, end, line = begin[filled], end[filled], line[filled]
            size, keys = end - begin, []
            for partner in (size, size - 1):
                half = partner // 2
                keys += [_sized(runs.run(begin, begin + half), 2 * partner),
                         _sized(runs.run(end - half, end), 2 * partner + 1)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(owner)),
                "version": part.column("version").take(pa.array(owner)), "line": pa.array(line.astype(np.int32)),
                "hash": pa.array(_sized(runs.run(begin, end), size)),
                **{f"key{number}": pa.array(key, mask=size < LEAST_CHARS) for number, key in enumerate(keys)}})


def _variant_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Blocks of lines with the hash of each line, and for each of its characters the hash without it.

    Also returns to which line a character belongs, its place there, and whether it repeats the one
    before, so that leaving it out makes no new variant.
    """
    for batch in batches:
        for part in text_slices(batch, "text", 1 << 19):
            texts = part.column("text").to_pylist()
            runs = RunHashes("".join(texts))
            size = np.array([len(text) for text in texts])
            begin = np.cumsum(size) - size
            owner = np.repeat(np.arange(len(texts)), size)
            place = np.arange(len(owner))
            deleted = _sized(runs.without(begin[owner], place, (begin + size)[owner]), size[owner] - 1)
            inside = place - begin[owner]
            again = (inside > 0) & (runs.codes == np.roll(runs.codes, 1))
            yield part, _sized(runs.run(begin, begin + size), size), deleted, owner, inside, again


def _variant_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different variant of each line once, the line itself included."""
    for _, whole, deleted, _, _, again in _variant_parts(batches):
        yield pa.RecordBatch.from_pydict({"variant": np.append(whole, deleted[~again])})


def _shared_variants(texts: DataFrame) -> DataFrame:
    """Variants that several lines may have: ``variant``, ``place`` (-1: the line itself) and where the line is."""
    hashes = texts.mapInArrow(_variant_hashes, "variant long")
    size = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    shared = texts.sparkSession.sparkContext.broadcast(repeated_bits(hashes, filter_bits(size)))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, whole, deleted, owner, inside, _ in _variant_parts(batches):
            variant = np.append(whole, deleted)
            hit = np.flatnonzero(contained(shared.value, variant))
            rows = pa.array(np.append(np.arange(len(whole)), owner)[hit])
            yield pa.RecordBatch.from_pydict({
                "variant": variant[hit], "place": np.append(np.full(len(whole), -1), inside)[hit].astype(np.int32),
                **{name: part.column(name).take(rows) for name in PLACE}})

    found = texts.mapInArrow(hits, "variant long, place int, doc_id long, version long, line int")
    return found.select("variant", "place", F.struct(*PLACE).alias("at"))


def _near_copies(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Places of first occurrences that have an earlier line within one edit."""
    spark = docs.sparkSession
    keyed = distinct.select("hash", F.explode(F.array(*[
        F.struct(F.col(f"key{number}").alias("key"), F.lit(number < 2).alias("own")) for number in range(4)])).alias("k"))
    meeting = stored(keyed.groupBy("k.key").agg(F.min("hash").alias("a"), F.max("hash").alias("b"), F.max("k.own").alias("own"))
                     .where("a < b AND own").select("key"), "half-lines")
    # Few lines meet another, so a sparse filter keeps most of the others out of the join.
    test = may_contain(spark, seen_bits(meeting, filter_bits(8 * meeting.count())))
    maybe = test(F.col("key0")) | test(F.col("key1")) | test(F.col("key2")) | test(F.col("key3"))
    halves = distinct.where(maybe).select("first", F.explode(F.array(*[f"key{number}" for number in range(4)])).alias("key"))
    candidates = stored(halves.join(meeting, "key", "left_semi").select("first.*").distinct(), "candidate-lines")
    wanted = rows_with_ids(docs, candidates.select(F.col("doc_id").alias("id")))
    texts = stored(wanted.select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
                   .join(candidates, PLACE), "candidate-texts")
    hits = stored(_shared_variants(texts), "variant-hits")
    deleted, whole = hits.where("place >= 0"), hits.where("place < 0").select("variant", F.col("at").alias("other"))
    first = deleted.groupBy("variant", "place").agg(F.min("at").alias("other"))
    pairs = deleted.join(first, ["variant", "place"]).select("at", "other").unionByName(
        deleted.join(whole, "variant").select("at", "other")).where("at != other").select(
        F.greatest("at", "other").alias("later"), F.least("at", "other").alias("earlier")).distinct()
    later = texts.select(F.struct(*PLACE).alias("later"), F.col("text").alias("later_text"))
    earlier = texts.select(F.struct(*PLACE).alias("earlier"), F.col("text").alias("earlier_text"))
    return pairs.join(later, "later").join(earlier, "earlier").where(
        F.levenshtein("later_text", "earlier_text", 1).between(0, 1)).select("later.*").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``line`` (from 0) of every line of ``docs`` (``doc_id, text``) that goes.

    ``version`` is the xxhash64 of the text and tells rows with the same ``doc_id`` apart; if their texts
    are equal too, they are one document. Rows without ``doc_id`` or text have no lines.
    """
    docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    lines = stored(docs.mapInArrow(_lines, "doc_id long, version long, line int, hash long, "
                                           "key0 long, key1 long, key2 long, key3 long"), "line-hashes")
    distinct = stored(lines.groupBy("hash").agg(
        F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("copies"),
        *[F.min(f"key{number}").alias(f"key{number}") for number in range(4)]), "distinct-lines")
    several = stored(distinct.where("copies > 1").select("hash", "first"), "repeated-lines")
    test = may_contain(docs.sparkSession, seen_bits(several.select("hash"), filter_bits(several.count())))
    copies = lines.where(test(F.col("hash"))).select("hash", *PLACE).join(several, "hash").where(
        F.struct(*PLACE) != F.col("first")).select(*PLACE)
    return copies.unionByName(_near_copies(docs, distinct.where("key0 IS NOT NULL"))).distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of ``text``; other columns are unchanged.

    A last column counts the lines removed: ``removed_lines``, or that name with underscores added if
    it is taken. Documents without repeated lines are not shuffled.
    """
    count, places = free_name(docs, "removed_lines"), free_name(docs, "edited_lines")
    name, version = free_name(docs, "edited_id"), free_name(docs, "edited_version")
    edits = stored(repeated_lines(docs.select("doc_id", "text")).groupBy(
        F.col("doc_id").alias(name), F.col("version").alias(version)).agg(F.collect_set("line").alias(places)), "line-edits")
    ids = edits.select(F.col(name).cast("long").alias("id"))
    hashed = F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("long")))
    test = may_contain(docs.sparkSession, seen_bits(ids.select(F.xxhash64("id").alias("hash")), filter_bits(ids.count())))(hashed)
    kept = F.filter(F.split("text", "\n", -1), lambda line, place: ~F.array_contains(places, place))
    same = (F.col("doc_id") == F.col(name)) & (F.xxhash64("text") == F.col(version))
    edited = docs.where(test).join(edits, same, "left").withColumns({
        "text": F.when(F.col(places).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        count: F.greatest(F.size(F.coalesce(places, F.array().cast("array<int>"))), F.lit(0))}).drop(name, version, places)
    return docs.where(~test).withColumn(count, F.lit(0)).unionByName(edited)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
