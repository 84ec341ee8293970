"""Similarity self-join of documents on their sets of word shingles, by signature trees.

Documents link when the Jaccard similarity of their sets of five-word shingles is at least 0.8.
The join returns classes, not pairs: each document with the smallest ``doc_id`` it can reach.

1. Equal sets collapse to one representative, so thousands of copies cost no comparison.
2. The tree's root has far too many children to visit in pairs. Min-hash keys (``BANDS`` keys of
   ``BAND_HASHES`` minima) say which documents can meet below it: a pair at the threshold shares
   no key with probability (1 - 0.8^3)^30, about 5e-10. Documents joined by keys form a block.
3. In each block a signature tree is traversed against itself. Blocks over ``BLOCK_SHINGLES`` are
   cut into two differently drawn sets of parts, which joins most members; then the members
   outside the block's main component are compared with all others, part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.bit_filter import rows_with_ids, rows_without_ids
from ledgerforge.llm.blocks import links_inside, outsiders_against_all
from ledgerforge.llm.components import connected_components
from ledgerforge.llm.signature_tree import block_links
from ledgerforge.llm.storage import read_table, stored, text_slices
from ledgerforge.llm.word_hashes import mix, set_digests, shingle_hashes, split_words

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_HASHES = 30, 3
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 1000
TOKEN_BITS = 52
_FACTORS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_HASHES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of ``width`` words (52-bit hashes) of each text, joined, and the offsets per text."""
    tokens, first = shingle_hashes(split_words(texts), width)
    bits = np.uint64(TOKEN_BITS)
    parts, counts = [], []
    for begin in range(0, len(texts), 1 << 12):
        ends = first[begin:begin + (1 << 12) + 1]
        owner = np.repeat(np.arange(len(ends) - 1, dtype=np.uint64), np.diff(ends))
        keyed = np.sort((owner << bits) | (tokens[ends[0]:ends[-1]] >> np.uint64(64 - TOKEN_BITS)))
        keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])] if len(keyed) else keyed
        counts.append(np.bincount((keyed >> bits).astype(np.int64), minlength=len(ends) - 1))
        parts.append(keyed & np.uint64((1 << TOKEN_BITS) - 1))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            tokens, first = shingle_sets(part.column("text"))
            sizes = np.diff(first)
            some = np.flatnonzero(sizes)
            total, parity = set_digests(tokens, first)
            keys = np.zeros((len(some), BANDS), np.uint64)
            if len(some):
                mixed = mix(tokens + np.uint64(1))
                for number, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(mixed * factor, first[some])
                    band = number // BAND_HASHES
                    keys[:, band] = mix(keys[:, band] + least + np.uint64(band + 1))
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").cast(pa.int64()), "n_shingles": pa.array(sizes.astype(np.int64)),
                "total": pa.array(total.view(np.int64)), "parity": pa.array(parity.view(np.int64)),
                "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))})


def _block_links(block: pd.DataFrame) -> list[tuple[int, int]]:
    tokens, first = shingle_sets(pa.array(block["text"], pa.large_string()))
    return block_links(np.split(tokens, first[1:-1]), block["label"].to_numpy(), block["open"].to_numpy(bool), PERCENT)


def _large_block_links(members: DataFrame) -> DataFrame:
    """Links in blocks of more than one part. ``members``: ``block, parts, doc_id, label, text``."""
    dealt = members.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("draw")).select(
        F.xxhash64("block", "draw", F.pmod(F.xxhash64("doc_id", "draw"), "parts")).alias("block"),
        "doc_id", "label", F.lit(True).alias("open"), "text")
    links = stored(links_inside(dealt, "block", _block_links), "part-links")
    components = connected_components(links)
    members = stored(members.drop("label").join(components, F.col("doc_id") == F.col("node"), "left").select(
        "block", "parts", "doc_id", F.coalesce("component", "doc_id").alias("label"), "text"), "labelled-members")
    return links.unionByName(links_inside(outsiders_against_all(members), "block", _block_links))


def similarity_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id, text``).

    Null and wordless texts have no shingles and stand alone; so does a row without ``doc_id``,
    whose ``component_id`` is then null. Rows that repeat a ``doc_id`` are one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(docs.mapInArrow(
        _profiles, "doc_id long, n_shingles long, total long, parity long, keys array<long>"), "shingle-profiles")
    with_sets = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(with_sets.groupBy("n_shingles", "total", "parity").agg(
        F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")), "equal-sets")
    keyed = classes.select("first_id", F.explode("keys").alias("key"))
    meeting = stored(keyed.groupBy("key").agg(F.min("first_id").alias("b"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "meeting-keys")
    blocks = connected_components(keyed.join(meeting, "key").select(F.col("first_id").alias("a"), "b"))
    members = stored(blocks.join(classes, F.col("node") == F.col("first_id")).select(
        "node", F.col("component").alias("block"), "n_shingles"), "block-members")
    parts = stored(members.groupBy("block").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)
    ).cast("int").alias("parts"), F.sum("n_shingles").alias("shingles")), "block-parts")
    wanted = rows_with_ids(docs, members.select(F.col("node").alias("id")))
    texts = stored(wanted.join(members.join(parts, "block"), F.col("doc_id") == F.col("node")).select(
        "block", "parts", "doc_id", F.col("doc_id").alias("label"), "text"), "block-texts")
    weight = parts.where("parts = 1").agg(F.sum("shingles")).first()[0] or 0
    groups = max(1, 4 * weight // BLOCK_SHINGLES)
    links = links_inside(texts.where("parts = 1").withColumn("open", F.lit(True)).withColumn(
        "task", F.pmod(F.xxhash64("block"), F.lit(groups))), "task", _block_links)
    if parts.where("parts > 1").head(1):
        links = links.unionByName(_large_block_links(texts.where("parts > 1")))
    components = stored(connected_components(links), "similarity-components")
    linked = stored(classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "n_shingles", "total", "parity", F.coalesce("component", "first_id").alias("component_id")), "class-components")
    found = with_sets.drop("keys").join(linked, ["n_shingles", "total", "parity"])
    alone = profiles.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n_shingles", "component_id").unionByName(alone)


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class only the row with the smallest ``doc_id``.

    Documents without words, and rows without ``doc_id``, all stay. Columns are unchanged.
    """
    copies = similarity_classes(docs.select("doc_id", "text")).where("doc_id != component_id")
    return rows_without_ids(docs, stored(copies.select(F.col("doc_id").alias("id")).distinct(), "near-copies"))


def similarity_classes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes over all documents."""
    return similarity_classes(read_table(spark, folder, "documents"))
