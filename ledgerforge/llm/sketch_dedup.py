"""Near copies of documents by fast similarity sketching, banding and exact verification.

Documents link when the sets of their three-word shingles have a Jaccard similarity of at least 0.85.

1. Equal sets collapse to one representative, so thousands of copies cost no comparison.
2. Sketches are cut into bands. A linked pair shares no band with probability (1 - 0.85^6)^32, about 3e-7.
3. In each band the document with the smallest id is compared with all others on their full sets.
   Distances add up: whatever links to a document at distance 0.15 or less from it is itself within
   0.3, that is at similarity 0.7 or more. So only documents under 0.85 remain to be compared: with those
   linked to it if they reach 0.7, and with each other if their sketches agree.
4. Documents that may still be linked to others than they are joined with form families, and only
   inside these are all pairs of different components compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.bit_filter import rows_with_ids
from ledgerforge.llm.blocks import links_inside, outsiders_against_all
from ledgerforge.llm.components import connected_components
from ledgerforge.llm.jaccard_join import shingle_sets
from ledgerforge.llm.signature_tree import similar
from ledgerforge.llm.similarity_sketch import BINS, band_keys, short_forms, sketches
from ledgerforge.llm.storage import read_table, stored, text_slices
from ledgerforge.llm.word_hashes import set_digests

SHINGLE_WORDS = 3
PERCENT = 85
NEAR_PERCENT = 70
#: Sketches of a linked pair have fewer equal bins than this with probability 3e-8.
EQUAL_BINS = int(0.68 * BINS)
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 1000
CELL_SKETCHES = 4096


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            tokens, first = shingle_sets(part.column("text"), SHINGLE_WORDS)
            total, parity = set_digests(tokens, first)
            found = sketches(tokens, first)
            ends = np.arange(len(found) + 1, dtype=np.int32)
            keys = pa.array(band_keys(found).ravel().view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_shingles": np.diff(first),
                "total": total.view(np.int64), "parity": parity.view(np.int64),
                "keys": pa.ListArray.from_arrays(pa.array(ends * (len(keys) // max(len(found), 1))), keys),
                "sketch": pa.array([row.tobytes() for row in short_forms(found)], pa.binary())})


def _sets(texts: pd.Series) -> list[np.ndarray]:
    tokens, first = shingle_sets(pa.array(texts, pa.large_string()), SHINGLE_WORDS)
    return np.split(tokens, first[1:-1])


def _near_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """Members of each block that are near its source (the row without ``source``), and whether they link."""
    found = []
    for _, block in rows.groupby("block", sort=False):
        sets, member = _sets(block["text"]), block["member"].to_numpy(bool)
        for source in np.flatnonzero(~member):
            for place in np.flatnonzero(member):
                if similar(sets[place], sets[source], NEAR_PERCENT):
                    found.append((block["doc_id"].iat[place], block["doc_id"].iat[source],
                                  similar(sets[place], sets[source], PERCENT)))
    return pd.DataFrame(found, columns=["a", "b", "linked"]).astype({"a": "int64", "b": "int64", "linked": "bool"})


def _agreeing(block: pd.DataFrame) -> list[tuple[int, int]]:
    """Links that join all documents of a block whose sketches agree, not all pairs of them."""
    forms, found = np.array([np.frombuffer(sketch, np.uint8) for sketch in block["sketch"]]), []
    labels = np.arange(len(forms))
    for place in range(len(forms) - 1):
        others = place + 1 + np.flatnonzero(labels[place + 1:] != labels[place])
        for other in others[(forms[others] == forms[place]).sum(axis=1) >= EQUAL_BINS]:
            if labels[other] != labels[place]:
                found.append((place, int(other)))
                labels[labels == labels[other]] = labels[place]
    return found


def _verified(block: pd.DataFrame) -> list[tuple[int, int]]:
    """Links between documents of a block with different labels, confirmed on their full sets."""
    tokens, first = shingle_sets(pa.array(block["text"], pa.large_string()), SHINGLE_WORDS)
    sets, forms, found = np.split(tokens, first[1:-1]), short_forms(sketches(tokens, first)), []
    labels, open_ = np.unique(block["label"], return_inverse=True)[1], block["open"].to_numpy(bool)
    for place in range(len(sets) - 1):
        others = place + 1 + np.flatnonzero((labels[place + 1:] != labels[place]) & (open_[place + 1:] | open_[place]))
        for other in others[(forms[others] == forms[place]).sum(axis=1) >= EQUAL_BINS]:
            if labels[other] != labels[place] and similar(sets[place], sets[other], PERCENT):
                found.append((place, int(other)))
                labels[labels == labels[other]] = labels[place]
    return found


def _in_tasks(blocks: DataFrame, weight: int) -> DataFrame:
    """Blocks dealt to tasks of bounded size."""
    return blocks.withColumn("task", F.pmod(F.xxhash64("block"), F.lit(max(1, 4 * weight // BLOCK_SHINGLES))))


def _total(rows: DataFrame, column: str) -> int:
    return int(rows.agg(F.sum(column)).first()[0] or 0)


def _source_links(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Which ``pairs`` (``doc_id, source, n_shingles``) are near: ``a, b, linked``."""
    parts = stored(pairs.groupBy("source").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"),
        F.sum("n_shingles").alias("shingles")), "source-parts")
    members = pairs.join(parts, "source").select("doc_id", F.xxhash64(
        "source", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).alias("block"), F.lit(True).alias("member"))
    sources = parts.select(F.col("source").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    placed = members.unionByName(sources.select("doc_id", F.xxhash64("doc_id", "part").alias("block"), F.lit(False).alias("member")))
    return _in_tasks(texts.join(placed, "doc_id"), _total(parts, "shingles")).groupBy("task").applyInPandas(
        lambda rows: _near_sources(rows), "a long, b long, linked boolean")


def _agreeing_links(remaining: DataFrame, forms: DataFrame) -> DataFrame:
    """Links between documents that share a band (``key, doc_id``) and whose sketches agree."""
    counts = stored(remaining.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "remaining-bands")
    own = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    cells = remaining.join(counts.withColumn("parts", F.ceil(F.col("n") / CELL_SKETCHES).cast("int")), "key").select(
        "key", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = cells.select("doc_id", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    tasks = F.lit(max(1, _total(counts, "n") // (8 * CELL_SKETCHES)))
    return links_inside(blocks.join(forms, "doc_id").withColumn("task", F.pmod(F.xxhash64("block"), tasks)), "task", _agreeing)


def _family_links(texts: DataFrame, families: DataFrame, joined: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links between documents of one family that aren't in one component yet."""
    label = F.coalesce("component", F.col("doc_id"))
    members = families.select(F.col("node").alias("doc_id"), F.col("component").alias("block")).join(
        joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "block", label.alias("label"))
    members = stored(members.join(sizes, "doc_id"), "family-members")
    parts = members.groupBy("block").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("parts"),
        F.sum("n_shingles").alias("shingles"), F.min("label").alias("low"), F.max("label").alias("high"))
    parts = stored(parts.where("low < high").drop("low", "high"), "open-families")
    rows = stored(texts.join(members.join(parts, "block").select("doc_id", "block", "label", "parts"), "doc_id"), "family-texts")
    small = _in_tasks(rows.where("parts = 1").withColumn("open", F.lit(True)), _total(parts.where("parts = 1"), "shingles"))
    return links_inside(small, "task", _verified).unionByName(
        links_inside(outsiders_against_all(rows.where("parts > 1")), "block", _verified))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, and the row that has it is kept. Null and
    wordless texts have no shingles and stand alone, and so does a row without ``doc_id``, which is kept
    with a null ``component_id``. Rows that repeat a ``doc_id`` are one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(docs.mapInArrow(_profiles, "doc_id long, n_shingles long, total long, parity long, "
                                      "keys array<long>, sketch binary"), "sketch-profiles")
    with_sets = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(with_sets.groupBy("n_shingles", "total", "parity").agg(
        F.min("doc_id").alias("first_id"), F.min_by(F.struct("keys", "sketch"), "doc_id").alias("s")).select(
        "n_shingles", "total", "parity", "first_id", "s.*"), "sketched-sets")

    banded = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", F.explode("keys").alias("key"))
    sources = banded.groupBy("key").agg(F.min("doc_id").alias("source"), F.count("*").alias("n")).where("n > 1")
    meetings = stored(banded.join(sources.drop("n"), "key").where("doc_id != source"), "band-meetings")
    sizes = stored(classes.groupBy(F.col("first_id").alias("doc_id")).agg(
        F.max("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "document-sketches")
    ids = meetings.select(F.explode(F.array("doc_id", "source")).alias("id")).distinct()
    texts = stored(rows_with_ids(docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), stored(ids, "meeting-ids"))
                   .join(ids, F.col("doc_id") == F.col("id")).drop("id"), "meeting-texts")

    near = stored(_source_links(texts, meetings.select("doc_id", "source", "n_shingles").distinct()), "near-sources")
    links = near.where("linked").select("a", "b")
    joined = stored(connected_components(links), "source-components")
    remaining = stored(meetings.select("key", "doc_id", "source").join(
        near.where("linked").select(F.col("a").alias("doc_id"), F.col("b").alias("source")), ["doc_id", "source"], "left_anti"
    ).select("key", "doc_id").distinct(), "remaining-meetings")
    agreeing = _agreeing_links(remaining, sizes.select("doc_id", "sketch"))
    families = connected_components(near.select("a", "b").unionByName(agreeing))
    more = _family_links(texts, families, joined, sizes.select("doc_id", "n_shingles"))

    components = stored(connected_components(links.unionByName(more)), "near-copy-components")
    labelled = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "n_shingles", "total", "parity", F.coalesce("component", "first_id").alias("component_id"))
    found = with_sets.select("doc_id", "n_shingles", "total", "parity").join(labelled, ["n_shingles", "total", "parity"])
    alone = profiles.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n_shingles", "component_id").unionByName(alone).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near copies over all documents."""
    return near_copy_classes(read_table(spark, folder, "documents"))
