"""Exact duplicate removal in two passes over a Bloom filter.

The first pass learns which filter bits are set by two or more texts. Only rows whose bits are
all of that kind may have a copy; they alone are shuffled and compared by SHA-256. The other rows
pass straight through. A too small filter only sends more rows along the exact path; it never
changes the result.

Texts are equal when identical after lower-casing A-Z; a null text counts as empty. Of equal texts
the row with the largest ``doc_id`` stays; a null ``doc_id`` is smaller than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.bit_filter import MAX_FILTER_BITS, filter_bits, may_contain, repeated_bits
from ledgerforge.llm.storage import free_name, read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: str = "text") -> Column:
    """SHA-256 (32 bytes) of the normalised text."""
    return F.unhex(F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), 256))


def find_copies(docs: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Rows repeated with the same ``doc_id`` and text share one group and one decision. An empty
    table gives an empty result.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("digest")), "text-digests")
    packed = repeated_bits(digests.select(F.xxhash64("digest").alias("hash")),
                           filter_bits(digests.count(), max_filter_bits))
    test = may_contain(docs.sparkSession, packed)
    marked = stored(digests.withColumn("maybe", test(F.xxhash64("digest"))), "marked-digests")
    single = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    several = marked.where("maybe").drop("maybe")
    groups = stored(several.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    compared = several.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
    return single.unionByName(compared)


def drop_copies(docs: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The documents without their exact copies, all columns kept as they are.

    Only rows that may have a copy are shuffled. A row repeated with the same ``doc_id`` and text
    stays once. Extra columns of any name pass through.
    """
    digest, keep = free_name(docs, "copy_digest"), free_name(docs, "copy_keep_id")
    winner = free_name(docs, "copy_digest_of")
    marked = docs.withColumn(digest, text_digest())
    hashes = marked.select(F.xxhash64(digest).alias("hash"))
    test = may_contain(docs.sparkSession, repeated_bits(hashes, filter_bits(docs.count(), max_filter_bits)))
    flag = test(F.xxhash64(digest))
    several = marked.where(flag)
    winners = several.groupBy(digest).agg(F.max("doc_id").alias(keep)).withColumnRenamed(digest, winner)
    kept = several.join(winners, (F.col(digest) == F.col(winner))
                        & F.col("doc_id").eqNullSafe(F.col(keep)), "left_semi").dropDuplicates([digest])
    return marked.where(~flag).unionByName(kept).drop(digest)


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and the SHA-256 of its normalised text."""
    return find_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
