"""Trace misspelt or exchanged person names back to a list of clean names.

A record matches a clean name if at most one inserted, deleted or replaced character, over both names
together, turns one into the other, as they stand or exchanged. Two pairs of names that differ by one
character become equal once it is deleted from one or both. So each pair is known by hashes of itself
and of all its forms with one character deleted; pairs that share a hash are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_edit_keys(first: str, last: str) -> Column:
    """Hashes of a pair of names and of its forms with one character deleted."""

    def shorter(name: str) -> Column:
        places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda place: F.overlay(F.col(name), F.lit(""), place, F.lit(1)))

    return F.array_distinct(F.concat(
        F.array(F.xxhash64(first, last)),
        F.transform(shorter(first), lambda name: F.xxhash64(name, F.col(last))),
        F.transform(shorter(last), lambda name: F.xxhash64(F.col(first), name))))


def nearest_names(records: DataFrame, names: DataFrame) -> DataFrame:
    """For each different pair of names in ``records``, the clean names at the least distance of 0 or 1.

    Both inputs have ``first_name`` and ``last_name``; pairs with a NULL take no part. Returns
    ``first_name, last_name, distance, candidates`` and ``only``, the clean pair if there is just one.
    Pairs without a match have no row. Exact matches are found first, so that only what is left of
    the records is compared by its shortened forms.
    """
    pair = ["first_name", "last_name"]
    wanted = records.select(*pair).dropna().distinct()
    clean = names.select(*pair).dropna().distinct().select(F.struct(*pair).alias("clean"))
    straight = F.struct(F.col("clean.first_name").alias("a"), F.col("clean.last_name").alias("b"))
    exchanged = F.struct(F.col("clean.last_name").alias("a"), F.col("clean.first_name").alias("b"))
    forms = clean.select("clean", F.explode(F.array_distinct(F.array(straight, exchanged))).alias("form")).select("clean", "form.*")

    equal = wanted.join(forms, (F.col("first_name") == F.col("a")) & (F.col("last_name") == F.col("b")))
    rest = wanted.join(forms, (F.col("first_name") == F.col("a")) & (F.col("last_name") == F.col("b")), "left_anti")
    near = rest.withColumn("key", F.explode(one_edit_keys(*pair))).join(
        forms.withColumn("key", F.explode(one_edit_keys("a", "b"))), "key").where(
        F.levenshtein("first_name", "a") + F.levenshtein("last_name", "b") == 1)
    found = equal.select(*pair, "clean", F.lit(0).alias("distance")).unionByName(
        near.select(*pair, "clean", F.lit(1).alias("distance")))
    return found.distinct().groupBy(*pair, "distance").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("clean").alias("least")).select(
        *pair, "distance", "candidates", F.when(F.col("candidates") == 1, F.col("least")).alias("only"))


def match_people(records: DataFrame, names: DataFrame) -> DataFrame:
    """All rows of ``records`` with ``distance``, ``candidates`` and ``only`` from ``nearest_names``.

    Unmatched rows have a NULL distance and 0 candidates.
    """
    found = nearest_names(records, names).withColumnsRenamed({"first_name": "_first", "last_name": "_last"})
    return records.join(found, (F.col("first_name") == F.col("_first")) & (F.col("last_name") == F.col("_last")), "left").drop(
        "_first", "_last").withColumn("candidates", F.coalesce("candidates", F.lit(0).cast("long")))


def trace_outcome(own_first: str, own_last: str) -> Column:
    """Whether a matched record's only candidate is the name it really has."""
    own = F.struct(F.col(own_first).alias("first_name"), F.col(own_last).alias("last_name"))
    return (F.when(F.col("candidates") == 0, "unmatched").when(F.col("candidates") > 1, "ambiguous")
            .when(F.col("only") == own, "correct").otherwise("wrong"))
