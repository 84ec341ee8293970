"""A training-corpus pipeline over ``documents``: filter, deduplicate, decontaminate and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.llm.decontamination import drop_contaminated
from ledgerforge.llm.exact_dedup import drop_copies
from ledgerforge.llm.jaccard_join import keep_one_of_each_class
from ledgerforge.llm.packing import packed_documents
from ledgerforge.llm.quality import drop_poor
from ledgerforge.llm.storage import read_table, stored


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects; null and empty texts are scored like others."""
    return drop_poor(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts; a null text equals an empty one."""
    return drop_copies(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies; documents without words, or without ``doc_id``, all stay."""
    return keep_one_of_each_class(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage; with an empty benchmark all stay."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences; a null or empty text has its end token alone."""
    return packed_documents(docs)


STAGES = [
    ("quality", quality_stage),
    ("exact_dedup", exact_dedup_stage),
    ("near_dedup", near_dedup_stage),
    ("decontamination", decontamination_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
