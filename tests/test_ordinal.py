"""Row numbers and samples on inputs larger than the rows Spark samples for range boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerforge.functions.ordinal import with_row_number
from ledgerforge.operators.layouts import pruned_lookup, read_layout, write_layout
from ledgerforge.operators.sampling import sample_exact, smallest_draws
from ledgerforge.operators.transforms import Lookup, apply_batches
from ledgerforge.plans.storage_jobs import relayout
from ledgerforge.sources.tables import read_ledger

ROWS = 300_000


def test_row_numbers_match_the_order_on_a_large_input(spark, scratch):
    rows = spark.range(ROWS).select(((F.col("id") * 7919) % ROWS).alias("key"), F.lit("x").alias("extra"), F.col("id").alias("other"))
    rows.repartition(5).write.parquet(f"{scratch}/rows")
    numbered = with_row_number(spark.read.parquet(f"{scratch}/rows"), ["key"], "n")
    assert numbered.where("n != key + 1").count() == 0
    assert numbered.count() == ROWS


def test_exact_sample_is_exact_and_independent_of_files(spark, scratch):
    rows = spark.range(ROWS).select("id", (F.col("id") % 7).alias("group"))
    rows.repartition(5).write.parquet(f"{scratch}/rows")
    rows.repartition(3).write.parquet(f"{scratch}/other")
    rows = spark.read.parquet(f"{scratch}/rows")
    for k in (50, 150_000):
        sample = sample_exact(rows, k, seed=3)
        again = sample_exact(spark.read.parquet(f"{scratch}/other"), k, seed=3)
        assert sample.count() == k
        assert sample.exceptAll(again).count() == 0


def test_repeated_rows_are_drawn_in_proportion(spark):
    rows = spark.createDataFrame([("common",)] * 100 + [("a",), ("b",), ("c",)], "name string").cache()
    hits = sum(sample_exact(rows, 1, seed=seed).first().name == "common" for seed in range(30))
    assert hits >= 25


def test_batches_refuse_repeated_lookup_keys(spark):
    rows = spark.createDataFrame([(1, 5, "")], "id long, dep long, name string")
    side = spark.createDataFrame([(5, "a"), (5, "b")], "id long, name string")
    with pytest.raises(ValueError, match="repeated keys"):
        apply_batches(rows, [[Lookup("name", "side", "name", "dep", "id")]], 1, lookups={"side": side})


def test_empty_id_is_found_by_a_pruned_read(spark, sf_small, scratch):
    ledger = read_ledger(spark, sf_small).limit(20).withColumn("id", F.when(F.col("row") == 1, "").otherwise(F.col("id")))
    ledger = ledger.cache()
    write_layout(ledger, f"{scratch}/ledger", "prefix2")
    found = pruned_lookup(read_layout(spark, f"{scratch}/ledger", "prefix2"), "prefix2", "")
    assert found.count() == ledger.where("id = ''").count()


def test_a_copy_stopped_before_its_progress_was_recorded_repeats_nothing(spark, sf_small, scratch):
    ledger = read_ledger(spark, sf_small)
    relayout(spark, ledger, f"{scratch}/copy", "month", f"{scratch}/lost-progress", max_chunks=1)
    copied = relayout(spark, ledger, f"{scratch}/copy", "month", f"{scratch}/progress")
    assert copied.count() == ledger.count()


def test_a_row_with_a_billion_copies_costs_as_many_draws_as_are_asked_for(spark):
    copies = spark.createDataFrame([(1, 10**9), (2, 10**9), (3, 1)], "_h long, _copies long")
    draws = smallest_draws(copies, 5, seed=1).collect()
    assert len(draws) == 11 and all(0 <= row._u < 1e-7 for row in draws if row._h < 3)


def test_smallest_draws_are_distributed_like_those_of_single_rows(spark):
    copies = spark.range(4000).selectExpr("id AS _h", "10L AS _copies")
    means = smallest_draws(copies, 3, seed=5).groupBy("_copy").avg("_u").orderBy("_copy").collect()
    # The j-th smallest of n uniform draws is j / (n + 1) on average.
    assert all(abs(row[1] - row._copy / 11) < 0.006 for row in means) and len(means) == 3
