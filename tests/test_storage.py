"""Layouts, pruned reads, compaction, statistics, catalog upkeep, JDBC and replay removal."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerforge.operators import layouts as L
from ledgerforge.operators import sampling
from ledgerforge.operators import transforms as X
from ledgerforge.plans import storage_jobs as J
from ledgerforge.sources import catalog, file_folders
from ledgerforge.sources.schemas import LEDGER_FIELDS


def same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("layout", ["bucket16", "month", "prefix2", "month_prefix2", "prefix2_month", "none"])
def test_layouts_keep_every_row(spark, odd_dir, scratch, layout):
    ledger = spark.read.parquet(f"{odd_dir}/bonus_registry.parquet")
    L.write_layout(ledger, f"{scratch}/t", layout)
    back = L.read_layout(spark, f"{scratch}/t", layout)
    assert same_multiset(back.select(*LEDGER_FIELDS), ledger.select(*LEDGER_FIELDS))
    if "prefix" in [n for n, _, _ in L.layout_spec(layout)]:
        assert dict(back.dtypes)["prefix"] == "string"
        bad = back.where(F.col("prefix") != F.substring("id", 1, 2)).count()
        assert bad == 0


def test_prefix_keeps_leading_zeros(spark, scratch):
    df = spark.createDataFrame([("00ab",), ("01cd",), ("0",), (None,)], "id string")
    L.write_layout(df.select("id", *[F.lit(None).cast(t).alias(n) for n, t in
                                    [(f.name, f.dataType) for f in L.ledger_schema().fields if f.name != "id"]])
                   .select(*LEDGER_FIELDS), f"{scratch}/p", "prefix2")
    back = {r["id"]: r["prefix"] for r in L.read_layout(spark, f"{scratch}/p", "prefix2").collect()}
    assert back == {"00ab": "00", "01cd": "01", "0": "0", None: None}


def test_pruned_lookup_reads_one_partition(spark, sf_medium, scratch):
    ledger = spark.read.parquet(f"{sf_medium}/bonus_registry.parquet")
    L.write_layout(ledger, f"{scratch}/b", "bucket32")
    table = L.read_layout(spark, f"{scratch}/b", "bucket32")
    profile = ledger.groupBy("accounted_for_bs_profile_id").count().orderBy(F.desc("count")).first()[0]
    got = L.pruned_lookup(table, "bucket32", profile)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "= " in plan
    want = ledger.where(F.col("accounted_for_bs_profile_id") == profile).select(*LEDGER_FIELDS)
    assert same_multiset(got, want)
    L.write_layout(ledger, f"{scratch}/p", "prefix2")
    one_id = ledger.select("id").first()[0]
    by_id = L.pruned_lookup(L.read_layout(spark, f"{scratch}/p", "prefix2"), "prefix2", one_id)
    assert same_multiset(by_id, ledger.where(F.col("id") == one_id).select(*LEDGER_FIELDS))


def test_sorted_layout_orders_files(spark, odd_dir, scratch):
    ledger = spark.read.parquet(f"{odd_dir}/bonus_registry.parquet")
    L.sorted_write(ledger, f"{scratch}/s", "id", files=4)
    back = spark.read.parquet(f"{scratch}/s").withColumn("_f", F.input_file_name())
    ranges = back.groupBy("_f").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("lo").collect()
    for a, b in zip(ranges, ranges[1:]):
        if a["hi"] is not None and b["lo"] is not None:
            assert a["hi"] <= b["lo"]
    assert same_multiset(back.drop("_f"), ledger)


def test_compact_merges_small_files_once(spark, odd_dir, scratch):
    ledger = L.with_layout_columns(spark.read.parquet(f"{odd_dir}/bonus_registry.parquet"), "month")
    ledger.repartition(6).write.partitionBy("month").parquet(f"{scratch}/c")
    before = catalog.data_files(spark, f"{scratch}/c").count()
    report = catalog.compact(spark, f"{scratch}/c", partition_columns=["month"]).collect()
    after = catalog.data_files(spark, f"{scratch}/c").count()
    assert report and after < before
    assert same_multiset(L.read_layout(spark, f"{scratch}/c", "month"), L.read_layout(spark, f"{scratch}/c", "month"))
    back = L.read_layout(spark, f"{scratch}/c", "month").select(*LEDGER_FIELDS, "month")
    assert same_multiset(back, ledger.select(*LEDGER_FIELDS, "month"))
    assert catalog.compact(spark, f"{scratch}/c", partition_columns=["month"]).count() == 0


def test_column_statistics_are_exact(spark, odd_dir):
    ledger = spark.read.parquet(f"{odd_dir}/bonus_registry.parquet")
    stats = {r["column"]: r for r in catalog.column_statistics(ledger).collect()}
    rows = ledger.collect()
    for c in ("id", "amount", "date", "cancelled", "registrar_type_id"):
        values = [r[c] for r in rows]
        present = [v for v in values if v is not None]
        s = stats[c]
        assert s["rows"] == len(rows) and s["nulls"] == len(values) - len(present)
        assert abs(s["distinct"] - len(set(present))) <= 0.05 * len(set(present)) + 1
        if c == "cancelled":
            assert s["min_value"] is None and s["max_value"] is None
        elif c == "amount":
            assert int(s["min_value"]) == min(present) and int(s["max_value"]) == max(present)


def test_catalog_jobs(spark, sf_small):
    created = J.create_table_job(spark, sf_small).collect()
    assert len(created) == 52 and created[0]["column"] == "id"
    required = {r["column"] for r in created if not r["nullable"]}
    assert required == {"bs_profile_id", "accounted_for_bs_profile_id", "bonus_type_id", "action_source_id",
                        "doc_to_track_type_id", "doc_to_track_id", "amount"}
    ensured = {r["table_name"]: (r["existed"], r["created"]) for r in J.ensure_tables_job(spark, sf_small).collect()}
    assert ensured["bonus_registry"] == (True, False) and ensured["saga_log"] == (False, True)
    dropped = {r["table_name"]: (r["rows_removed"], r["existed"]) for r in J.truncate_drop_job(spark, sf_small).collect()}
    assert dropped["saga_log"] == (0, False)
    assert dropped["key_registry"][0] == spark.read.parquet(f"{sf_small}/key_registry.parquet").count()


def test_ensure_tables_twice(spark, scratch):
    db = "lf_ensure_twice"
    catalog.create_database(spark, db, scratch)
    first = {r["table_name"]: r["created"] for r in catalog.ensure_tables(spark, db).collect()}
    second = {r["table_name"]: (r["existed"], r["created"]) for r in catalog.ensure_tables(spark, db).collect()}
    assert all(first.values()) and all(v == (True, False) for v in second.values())


def test_jdbc_roundtrip_keeps_rows(spark, sf_medium):
    back = J.jdbc_roundtrip_job(spark, sf_medium)
    source = spark.read.parquet(f"{sf_medium}/departments.parquet")
    assert same_multiset(back, source.select("id", "name", "budget"))


def test_dedupe_replays_laws(spark, odd_dir):
    ledger = spark.read.parquet(f"{odd_dir}/bonus_registry.parquet")
    out = sampling.dedupe_replays(ledger).cache()
    non_null = out.where(F.col("id").isNotNull())
    assert non_null.select("id").distinct().count() == non_null.count()
    assert out.agg(F.sum("copies")).first()[0] == ledger.count()
    rows = ledger.collect()
    for r in out.where(F.col("id").isNotNull()).limit(200).collect():
        copies = [x for x in rows if x["id"] == r["id"]]
        firsts = sorted(copies, key=lambda x: (x["ingested_at"] is None, x["ingested_at"] or 0))
        assert r["ingested_at"] == firsts[0]["ingested_at"] and r["copies"] == len(copies)
    again = sampling.dedupe_replays(out.drop("copies"))
    assert same_multiset(again.drop("copies"), out.drop("copies"))


def rows_read(df) -> int:
    """Rows that the only scan of a collected query produced."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    return plan.collectLeaves().head().metrics().get("numOutputRows").get().value()


def test_relayout_resumes_without_repeats_and_reads_each_file_once(spark, odd_dir, scratch):
    spark.read.parquet(f"{odd_dir}/bonus_registry.parquet").repartition(6).write.parquet(f"{scratch}/source dir")
    ledger = spark.read.parquet(f"{scratch}/source dir")
    progress = f"{scratch}/progress"
    J.relayout(spark, ledger, f"{scratch}/r", "bucket16", progress, 2, max_chunks=1)
    stopped = L.read_layout(spark, f"{scratch}/r", "bucket16").count()
    assert 0 < stopped < ledger.count()
    out = J.relayout(spark, ledger, f"{scratch}/r", "bucket16", progress, 2)
    assert same_multiset(out.select(*LEDGER_FIELDS), ledger.select(*LEDGER_FIELDS))
    plan = spark.read.parquet(f"{progress}/plan").collect()
    assert len({row.file for row in plan}) == len(plan) == 6
    own = [row.file for row in plan if row.chunk == 0]
    assert rows_read(ledger.select("id").where(F.col("_metadata.file_path").isin(own))) == stopped


def test_one_id_skips_row_groups_of_an_unsorted_copy(spark, scratch):
    ids = spark.range(200_000).selectExpr("sha2(string(id), 256) AS id", "id AS amount").repartition(4)
    L.write_layout(ids.selectExpr("*", "NULL::timestamp_ntz AS date"), f"{scratch}/ids", "none")
    table = spark.read.parquet(f"{scratch}/ids")
    wanted = ids.first().id
    found = table.where(F.col("id") == wanted)
    assert rows_read(found) < 100_000 and found.count() == 1


def test_an_empty_id_has_an_empty_prefix(spark, scratch):
    rows = spark.createDataFrame([("", 1), (None, 2), ("a", 3), ("007", 4)], "id string, amount int")
    L.write_layout(rows, f"{scratch}/p", "prefix2")
    found = L.with_whole_prefix(L.read_layout(spark, f"{scratch}/p", "prefix2"))
    assert {(row.id, row.prefix) for row in found.collect()} == {("", ""), (None, None), ("a", "a"), ("007", "00")}


def test_sampling(spark, odd_dir):
    ledger = spark.read.parquet(f"{odd_dir}/bonus_registry.parquet")
    a = sampling.sample_exact(ledger, 50, 3)
    b = sampling.sample_exact(ledger.repartition(7), 50, 3)
    assert a.count() == 50 and same_multiset(a, b)
    assert a.exceptAll(ledger).count() == 0
    assert sampling.sample_exact(ledger.limit(10), 50, 3).count() == 10
    assert sampling.sample_percent(ledger, 50, 3).count() == 50
    assert sampling.sample_fraction(1000, 50) == 7.5 and sampling.sample_fraction(10**9, 1) == 0.5


def test_adhoc_sql_allows_only_listed_statements(spark, sf_small):
    assert J.adhoc_sql_job(spark, sf_small).count() > 0
    with pytest.raises(ValueError):
        J.run_sql(spark, "DROP TABLE bonus_registry")


def test_sampling_counts_copies_of_in_memory_rows(spark):
    df = spark.createDataFrame([("same", 1)] * 100 + [("other", 2)] * 3, "v string, n int")
    out = sampling.sample_exact(df, 10, 1).collect()
    assert len(out) == 10
    again = sampling.sample_exact(df.repartition(5), 10, 1).collect()
    assert sorted(out) == sorted(again)
    assert sampling.sample_exact(df, 200, 1).count() == 103


def test_rewrite_partitions_updates_and_drops_emptied(spark, scratch):
    db = "lf_rewrite_test"
    catalog.create_database(spark, db, scratch)
    table = f"`{db}`.t"
    df = spark.createDataFrame([(f"id{i}", i % 4, i) for i in range(20)] + [("dup", 3, 99), ("dup", 3, 99)],
                               "id string, bucket int, amount int")
    df.write.partitionBy("bucket").format("parquet").saveAsTable(table)
    changed = catalog.rewrite_partitions(spark, table, lambda rows: rows.where(F.col("amount") < 4),
                                         lambda rows: rows.withColumn(
                                             "amount", F.when(F.col("amount") < 4, F.lit(-1)).otherwise(F.col("amount"))))
    assert changed == 4
    got = sorted((r["id"], r["amount"]) for r in spark.table(table).collect())
    want = sorted((f"id{i}", -1 if i < 4 else i) for i in range(20)) + [("dup", 99), ("dup", 99)]
    assert got == sorted(want)
    ids = spark.createDataFrame([("dup",)] + [(f"id{i}",) for i in range(1, 20, 4)], "id string")
    removed = catalog.rewrite_partitions(spark, table, lambda rows: rows.join(ids, "id", "left_semi"),
                                         lambda rows: X.delete_ids(rows, ids))
    assert removed == 7
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert "bucket=1" not in parts and spark.table(table).count() == 15
    again = catalog.rewrite_partitions(spark, table, lambda rows: rows.join(ids, "id", "left_semi"),
                                       lambda rows: X.delete_ids(rows, ids))
    assert again == 0


def test_rewrite_partitions_drops_an_emptied_null_partition(spark, scratch):
    catalog.create_database(spark, "lf_null_partition", scratch)
    table = "`lf_null_partition`.t"
    spark.createDataFrame([("a", None), ("b", "x"), ("c", None)], "id string, part string") \
        .write.partitionBy("part").format("parquet").saveAsTable(table)
    gone = F.col("id").isin("a", "c")
    assert catalog.rewrite_partitions(spark, table, lambda rows: rows.where(gone), lambda rows: rows.where(~gone)) == 2
    assert [tuple(r) for r in spark.table(table).collect()] == [("b", "x")]


def test_compact_keeps_partition_values_as_text(spark, scratch):
    rows = spark.createDataFrame([(i, "007" if i % 2 else "010") for i in range(20)], "id int, code string")
    rows.repartition(4).write.partitionBy("code").parquet(f"{scratch}/codes")
    assert catalog.compact(spark, f"{scratch}/codes").count() == 2
    back = spark.read.schema(rows.schema).parquet(f"{scratch}/codes")
    assert same_multiset(back.select("id", "code"), rows)


def modified_files(spark, path: str) -> dict:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    return {row.path: (row.modificationTime, row.length) for row in files.drop("content").collect()}


def test_merging_small_files_leaves_large_ones_alone(spark, scratch):
    path, schema = f"{scratch}/files", "id long, text string, code string"
    large = spark.range(60000).selectExpr("id", "sha2(string(id), 256) AS text", "'007' AS code")
    file_folders.append_files(large.coalesce(1), path, ["code"])
    kept = modified_files(spark, path)
    for start in range(3):
        rows = spark.range(start, 300, 3).selectExpr("id", "'x y' AS text", "CASE WHEN id % 2 = 0 THEN '007' WHEN id % 5 > 0 THEN '1:0' END AS code")
        file_folders.append_files(rows.repartition(2), path, ["code"])
    before = spark.read.schema(schema).parquet(path).select("id", "text", "code").collect()
    report = catalog.compact(spark, path, threshold=1_000_000).collect()
    assert sorted((row.files_before, row.files_after) for row in report) == [(3, 1)] * 3
    after = modified_files(spark, path)
    assert len(after) == 4 and kept.items() <= after.items()
    table = file_folders.read_files(spark, path, spark.createDataFrame([], schema).schema)
    assert sorted(table.collect(), key=str) == sorted(before, key=str)
    assert catalog.compact(spark, path, threshold=1_000_000).count() == 0 and modified_files(spark, path) == after


@pytest.mark.parametrize("stops_at", ["_write_merged", "_empty_folders"])
def test_a_stopped_merge_is_undone_or_finished(spark, scratch, monkeypatch, stops_at):
    path = f"{scratch}/{stops_at}"
    for start in range(3):
        file_folders.append_files(spark.range(start, 90, 3).coalesce(1), path)
    real = getattr(file_folders, stops_at)

    def stop(*args):
        if stops_at == "_write_merged":
            real(*args)
        raise InterruptedError

    monkeypatch.setattr(file_folders, stops_at, stop)
    with pytest.raises(InterruptedError):
        catalog.compact(spark, path)
    monkeypatch.setattr(file_folders, stops_at, real)
    catalog.compact(spark, path)
    assert sorted(row.id for row in spark.read.parquet(path).collect()) == list(range(90))
    assert catalog.data_files(spark, path).count() == 1


def test_folders_with_a_large_file_stay_as_they_are(spark, scratch):
    path = f"{scratch}/plain"
    spark.range(100000).coalesce(1).write.parquet(path)
    spark.range(10).repartition(2).write.mode("append").parquet(path)
    before = modified_files(spark, path)
    assert catalog.compact(spark, path, threshold=100_000).count() == 0 and modified_files(spark, path) == before
