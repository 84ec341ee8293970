"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.storage import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one centre that itself hangs on nothing."""
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))).alias("r")).select("r.*")
    roles = roles.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return not roles.where("hangs > 1 OR hangs > 0 AND holds > 0").head(1)


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``edges`` has two long columns ``a`` and ``b``; direction, order and repeats don't matter, and
    self-links and nulls are ignored. Each round hangs every node's neighbours on their smallest
    member, first the larger ones and then the smaller ones, and is written to the shared folder.
    Links never leave the executors.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.a", "e.b").where("a != b").distinct()
        edges = stored(small, "component-links")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
