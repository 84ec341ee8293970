"""Ledger reads and reports agree with their reference SQL at two scales and on odd data."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerforge.operators import ledger_reads
from ledgerforge.operators.parameters import discover_parameters
from ledgerforge.plans import ledger_reports as R
from ledgerforge.plans import ledger_reports_sql as S
from tests.oracle import assert_matches

CASES = [
    (R.document_debits_report, S.DOCUMENT_DEBITS_SQL),
    (R.profile_page_report, S.PROFILE_PAGE_SQL),
    (R.profile_active_report, S.PROFILE_ACTIVE_SQL),
    (R.owner_active_report, S.OWNER_ACTIVE_SQL),
    (R.profile_bonus_type_report, S.PROFILE_BONUS_TYPE_SQL),
    (R.profile_unexpired_report, S.PROFILE_UNEXPIRED_SQL),
    (R.quota_counts_report, S.QUOTA_COUNTS_SQL),
    (R.by_registrar_report, S.BY_REGISTRAR_SQL),
    (R.global_page_report, S.GLOBAL_PAGE_SQL),
    (R.count_report, S.COUNT_SQL),
    (R.sum_amount_report, S.SUM_AMOUNT_SQL),
    (R.avg_amount_report, S.AVG_AMOUNT_SQL),
    (R.min_amount_report, S.MIN_AMOUNT_SQL),
    (R.max_amount_report, S.MAX_AMOUNT_SQL),
    (R.by_registrar_type_report, S.BY_REGISTRAR_TYPE_SQL),
    (R.by_date_report, S.BY_DATE_SQL),
    (R.queue_status_report, S.QUEUE_STATUS_SQL),
    (R.store_stats_report, S.STORE_STATS_SQL),
    (R.outbox_ages_report, S.OUTBOX_AGES_SQL),
    (R.balance_report, S.BALANCE_SQL),
    (R.latency_summary_report, S.LATENCY_SUMMARY_SQL),
    (R.delivery_lag_report, S.DELIVERY_LAG_SQL),
    (R.list_page_report, S.LIST_PAGE_SQL),
    (R.top_balances_report, S.TOP_BALANCES_SQL),
    (R.keyset_page_report, S.KEYSET_PAGE_SQL),
    (R.filter_date_range_report, S.FILTER_DATE_RANGE_SQL),
    (R.filter_amount_range_report, S.FILTER_AMOUNT_RANGE_SQL),
    (R.filter_recent_report, S.FILTER_RECENT_SQL),
    (R.profile_bonus_summary_report, S.PROFILE_BONUS_SUMMARY_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf_medium", "odd_dir"])
def test_report_matches_sql(spark, request, folder_fixture, report, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches(report(spark, folder), folder, sql)


def test_deep_pages_match_shallow(spark, sf_medium, monkeypatch):
    from ledgerforge.functions import ordinal
    from ledgerforge.operators import ledger_reads
    ledger = spark.read.parquet(f"{sf_medium}/bonus_registry.parquet")
    shallow = ledger_reads.global_page(ledger, offset=40, limit=30).collect()
    monkeypatch.setattr(ordinal, "TOP_K_LIMIT", 10)
    deep = ledger_reads.global_page(ledger, offset=40, limit=30).collect()
    assert sorted(shallow, key=lambda r: r["position"]) == sorted(deep, key=lambda r: r["position"])


@pytest.mark.parametrize("folder_fixture", ["sf_medium", "odd_dir"])
def test_date_bounded_aggregates_use_midnight_rule(spark, request, folder_fixture):
    from ledgerforge.operators import aggregates as agg
    from ledgerforge.operators import ledger_reads as reads
    from tests.oracle import duckdb_rows
    folder = request.getfixturevalue(folder_fixture)
    ledger = spark.read.parquet(f"{folder}/bonus_registry.parquet")
    bounds = ("2024-03-01", "2024-06-30")
    where = "\"date\" >= TIMESTAMP '2024-03-01 00:00:00' AND \"date\" <= TIMESTAMP '2024-06-30 00:00:00'"
    _, want = duckdb_rows(folder, f"SELECT count(*), CAST(sum(amount) AS BIGINT), min(amount), max(amount) "
                                  f"FROM bonus_registry WHERE {where}")
    got = (agg.count_rows(ledger, *bounds).first()[0], agg.sum_amount(ledger, *bounds).first()[0],
           agg.min_amount(ledger, *bounds).first()[0], agg.max_amount(ledger, *bounds).first()[0])
    assert got == tuple(want[0])
    only_to = agg.count_rows(ledger, None, "2024-06-30").first()[0]
    _, want_to = duckdb_rows(folder, "SELECT count(*) FROM bonus_registry "
                                     "WHERE \"date\" <= TIMESTAMP '2024-06-30 00:00:00'")
    assert only_to == want_to[0][0]
    _, types = duckdb_rows(folder, f"SELECT registrar_type_id, count(*) FROM bonus_registry WHERE {where} "
                                   "AND registrar_type_id IS NOT NULL GROUP BY 1")
    got_types = {r["registrar_type_id"]: r["count"] for r in agg.by_registrar_type(ledger, 100, *bounds).collect()}
    assert got_types == dict(types)
    positive = reads.count_positive(ledger).first()[0]
    _, want_pos = duckdb_rows(folder, "SELECT count(*) FROM bonus_registry WHERE amount > 0")
    assert positive == want_pos[0][0]


def test_discovered_parameters_return_the_rows_they_promise(spark, odd_dir):
    ledger = spark.read.parquet(f"{odd_dir}/bonus_registry.parquet")
    found = discover_parameters(ledger, limit=3)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    as_of = "2025-01-01"
    reads_of = {
        "document_debits": ledger_reads.not_cancelled() & (F.col("amount") < 0) & (
            F.col("date_of_expire").isNull() | (F.col("date_of_expire") >= F.lit(as_of).cast("date"))),
        "profile_active": ledger_reads.not_cancelled(), "owner_active": ledger_reads.not_cancelled(),
        "profile_bonus_type": ledger_reads.not_cancelled(),
        "profile_unexpired": F.col("date_of_expire") >= F.lit(as_of).cast("date"),
        "quota_counts": ledger_reads.not_cancelled() & (F.col("row") == 1) & F.col("bs_quota_id").isNotNull()}
    rows = found.collect()
    assert len({row.query for row in rows}) == 9 and all(1 <= row.rank <= 3 for row in rows)
    for row in rows:
        wanted = reads_of.get(row.query, F.lit(True))
        for name, value in json.loads(row.params).items():
            wanted = wanted & (F.col(name) == value)
        assert ledger.where(wanted).count() == row.hits > 0
    for query in {row.query for row in rows}:
        hits = [row.hits for row in sorted(rows, key=lambda row: row.rank) if row.query == query]
        assert hits == sorted(hits, reverse=True)
