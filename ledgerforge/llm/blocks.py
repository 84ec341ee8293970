"""Comparing documents inside blocks: what a task gets is bounded, however large a block is."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Finds links in one block: pairs of row positions.
LinkFinder = Callable[[pd.DataFrame], list[tuple[int, int]]]


def stars(ids: np.ndarray, links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Each linked member of a block with the smallest id that links lead to."""
    labels = ids.copy()
    for a, b in links:
        low, high = sorted((labels[a], labels[b]))
        labels[labels == high] = low
    return [(int(own), int(label)) for own, label in zip(ids, labels) if own != label]


def links_inside(members: DataFrame, group: str, find: LinkFinder) -> DataFrame:
    """Links ``a, b`` that ``find`` sees in each ``block`` (with ``doc_id``); a task gets one value of ``group``."""

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby("block", sort=False):
            if len(block) > 1:
                found += stars(block["doc_id"].to_numpy(), find(block))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return members.groupBy(group).applyInPandas(joined, "a long, b long")


def outsiders_against_all(members: DataFrame) -> DataFrame:
    """Smaller blocks in which every pair with different ``label`` of a large block meets.

    ``members`` has ``block, parts, doc_id, label`` and other columns. The label that most members of a
    block carry is its main one. Members outside it are dealt to the rows of a grid and everyone to its
    columns; each cell is a new block, where only pairs with an ``open`` member need comparing.
    """
    sizes = members.groupBy("block", "label").count()
    main = sizes.groupBy("block").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    outside = members.join(main, "block").withColumn("outside", F.col("label") != F.col("main"))
    counts = outside.groupBy("block").agg(F.sum(F.col("outside").cast("int")).alias("n"), F.count("*").alias("all"))
    dealt = outside.join(counts.where("n > 0"), "block").withColumn(
        "rest", F.ceil(F.col("n") * F.col("parts") / F.col("all")).cast("int"))
    everyone = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("rest") - 1)).alias("row"), F.pmod(
        F.xxhash64("doc_id", F.lit(3)), "parts").alias("column"), F.lit(False).alias("open"))
    others = dealt.where("outside").select("*", F.pmod(F.xxhash64("doc_id", F.lit(4)), "rest").alias("row"), F.explode(
        F.sequence(F.lit(0), F.col("parts") - 1)).alias("column"), F.lit(True).alias("open"))
    return everyone.unionByName(others).withColumn("block", F.xxhash64("block", "row", "column")).drop(
        "main", "outside", "n", "all", "rest", "row", "column", "parts")
