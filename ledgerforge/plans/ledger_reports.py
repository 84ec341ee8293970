"""Runnable ledger reads and reports over a folder of tables.

Each ``*_report(spark, folder)`` reads the tables it needs from ``folder``
and returns the lazy result. Where a query takes parameters and the caller
has none, the busiest matching value is discovered from the ledger first
(see ``operators.parameters``), so the run always hits data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators import aggregates as agg
from ledgerforge.operators import balances
from ledgerforge.operators import ledger_reads as reads
from ledgerforge.operators import parameters as params
from ledgerforge.session import work_dir
from ledgerforge.sources.tables import read_ledger, read_table

AS_OF = params.DEFAULT_AS_OF


def document_debits_report(spark: SparkSession, folder: str) -> DataFrame:
    ledger = read_ledger(spark, folder)
    found = params.first_row(params.document_debit_params(ledger, AS_OF, 1))
    if found is None:
        return reads.document_debits(ledger, "", "", "", "", AS_OF).limit(0)
    return reads.document_debits(ledger, found["doc_to_track_id"], found["doc_to_track_type_id"],
                                 found["accounted_for_bs_profile_id"], found["bonus_type_id"], AS_OF)


def _busiest_profile(ledger: DataFrame) -> str | None:
    return params.first_value(params.profile_params(ledger, 1), "accounted_for_bs_profile_id")


def profile_page_report(spark: SparkSession, folder: str) -> DataFrame:
    ledger = read_ledger(spark, folder)
    return reads.profile_page(ledger, _busiest_profile(ledger), offset=10, limit=50)


def profile_active_report(spark: SparkSession, folder: str) -> DataFrame:
    ledger = read_ledger(spark, folder)
    profile = params.first_value(params.active_profile_params(ledger, 1), "accounted_for_bs_profile_id")
    return reads.profile_active(ledger, profile)


def owner_active_report(spark: SparkSession, folder: str) -> DataFrame:
    ledger = read_ledger(spark, folder)
    return reads.owner_active(ledger, params.first_value(params.owner_params(ledger, 1), "bs_profile_id"))


def profile_bonus_type_report(spark: SparkSession, folder: str) -> DataFrame:
    ledger = read_ledger(spark, folder)
    found = params.first_row(params.profile_bonus_type_params(ledger, 1))
    return reads.profile_bonus_type(ledger, found["accounted_for_bs_profile_id"], found["bonus_type_id"])


def profile_unexpired_report(spark: SparkSession, folder: str) -> DataFrame:
    ledger = read_ledger(spark, folder)
    profile = params.first_value(params.unexpired_profile_params(ledger, AS_OF, 1),
                                 "accounted_for_bs_profile_id")
    return reads.profile_unexpired(ledger, profile, AS_OF)


def quota_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    ledger = read_ledger(spark, folder)
    return reads.quota_counts(ledger, params.first_value(params.quota_type_params(ledger, 1),
                                                         "registrar_type_id"))


def by_registrar_report(spark: SparkSession, folder: str) -> DataFrame:
    ledger = read_ledger(spark, folder)
    found = params.first_row(params.registrar_params(ledger, 1))
    return reads.by_registrar(ledger, found["registrar_type_id"], found["registrar_id"])


def global_page_report(spark: SparkSession, folder: str) -> DataFrame:
    return reads.global_page(read_ledger(spark, folder), offset=20, limit=100)


def by_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Point read of the smallest ledger id (found with one partial aggregate, no shuffle of ids)."""
    ledger = read_ledger(spark, folder)
    smallest = ledger.agg(F.min("id")).first()[0]
    return reads.by_id(ledger, smallest)


def count_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.count_rows(read_ledger(spark, folder))


def sum_amount_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.sum_amount(read_ledger(spark, folder))


def avg_amount_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.avg_amount(read_ledger(spark, folder))


def min_amount_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.min_amount(read_ledger(spark, folder))


def max_amount_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.max_amount(read_ledger(spark, folder))


def by_registrar_type_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.by_registrar_type(read_ledger(spark, folder), limit=100)


def by_date_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.by_date(read_ledger(spark, folder), limit=100)


def discover_parameters_report(spark: SparkSession, folder: str) -> DataFrame:
    return params.discover_parameters(read_ledger(spark, folder), AS_OF, 50)


def queue_status_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.queue_status(read_table(spark, folder, "outbox"))


def store_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.store_stats(read_ledger(spark, folder), read_table(spark, folder, "outbox"),
                           read_table(spark, folder, "key_registry"),
                           read_table(spark, folder, "amount_checks"))


def latency_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.latency_summary(read_table(spark, folder, "read_timings"))


def delivery_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.delivery_lag(read_ledger(spark, folder), width=5)


def delivery_lag_percentiles_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.delivery_lag_percentiles(read_ledger(spark, folder))


def list_page_report(spark: SparkSession, folder: str) -> DataFrame:
    return reads.list_page(read_ledger(spark, folder), limit=100, offset=0, order="asc", order_by="amount")


def top_balances_report(spark: SparkSession, folder: str) -> DataFrame:
    return reads.top_balances(read_ledger(spark, folder), limit=100)


def keyset_page_report(spark: SparkSession, folder: str) -> DataFrame:
    return reads.keyset_page(read_ledger(spark, folder), after="8", b=100)


def filter_date_range_report(spark: SparkSession, folder: str) -> DataFrame:
    return reads.filter_date_range(read_ledger(spark, folder), "2024-03-01", "2024-06-30")


def filter_amount_range_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with an amount in a range; the count of positive amounts is written beside, as its own table."""
    reads.count_positive(read_ledger(spark, folder)).write.parquet(
        work_dir(spark, "filter_amount_range") + "/positive")
    return reads.filter_amount_range(read_ledger(spark, folder), lo=100, hi=500, limit=100)


def filter_recent_report(spark: SparkSession, folder: str) -> DataFrame:
    return reads.filter_recent(read_ledger(spark, folder), as_of="2025-06-01", days=7, limit=100)


def bucket_distribution_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.bucket_distribution(read_ledger(spark, folder), buckets=32)


def outbox_ages_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.outbox_ages(read_table(spark, folder, "outbox"), "2026-01-01 00:00:00")


def balance_report(spark: SparkSession, folder: str) -> DataFrame:
    return balances.balance_as_of(read_ledger(spark, folder), "2025-12-31")


def profile_bonus_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.profile_bonus_summary(read_ledger(spark, folder), AS_OF)
