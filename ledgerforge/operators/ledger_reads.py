"""Filters, point reads and pages over the ledger.

Every function takes the ledger DataFrame and typed parameters and returns a
lazy DataFrame. Equality and range predicates are plain column comparisons,
so they reach the Parquet scan as pushed filters (and partition filters when
the ledger is stored in a partitioned layout, see ``operators.layouts``).

Text compares exactly as stored. ``cancelled = false`` keeps three-valued
logic: a NULL ``cancelled`` is not "false" and is excluded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.ordinal import first_rows
from ledgerforge.sources.schemas import LEDGER_FIELDS

PROFILE = "accounted_for_bs_profile_id"


def _date_literal(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def midnight(value) -> Column:
    """A date parameter taken at 00:00:00 as a timestamp without time zone."""
    return _date_literal(value).cast("timestamp_ntz")


def date_range_filter(df: DataFrame, date_from=None, date_to=None, column: str = "date") -> DataFrame:
    """Keep ``date >= date_from`` and ``date <= date_to``, both bounds at midnight.

    A row dated on ``date_to`` after 00:00:00 is excluded; with any bound, a
    NULL date is excluded; with none, every row is kept.
    """
    if date_from is not None:
        df = df.where(F.col(column) >= midnight(date_from))
    if date_to is not None:
        df = df.where(F.col(column) <= midnight(date_to))
    return df


def not_cancelled() -> Column:
    return F.col("cancelled") == F.lit(False)


def total_order(df: DataFrame, first: list[Column]) -> list[Column]:
    """``first`` followed by every other column ascending with NULLs last."""
    rest = [F.col(c).asc_nulls_last() for c in df.columns]
    return [*first, *rest]


def ranked_slice(df: DataFrame, order: list[Column], offset: int, limit: int,
                 position: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` in ``order``, with their 1-based position.

    A shallow page plans as a top-k (``TakeOrderedAndProject``) of
    ``offset + limit`` rows, so no full sort happens; a deep page numbers the
    rows across range partitions instead of gathering them in one task
    (see ``functions.ordinal.first_rows``).
    """
    if offset < 0 or limit <= 0:
        raise ValueError("offset must be >= 0 and limit > 0")
    return first_rows(df, order, offset + limit, position).where(F.col(position) > offset)


def document_debits(ledger: DataFrame, doc_id: str, doc_type: str, profile: str,
                    bonus_type: str, as_of) -> DataFrame:
    """Amounts of unexpired, uncancelled debits of one profile against one tracked document."""
    return ledger.where(
        (F.col("doc_to_track_id") == doc_id)
        & (F.col("doc_to_track_type_id") == doc_type)
        & (F.col(PROFILE) == profile)
        & (F.col("bonus_type_id") == bonus_type)
        & (F.col("amount") < 0)
        & not_cancelled()
        & (F.col("date_of_expire").isNull() | (F.col("date_of_expire") >= _date_literal(as_of)))
    ).select("amount")


def newest_first(df: DataFrame) -> list[Column]:
    return total_order(df, [F.col("date").desc_nulls_last(), F.col("id").asc_nulls_last()])


def profile_page(ledger: DataFrame, profile: str, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of a profile's rows, newest first, with the position in the whole order."""
    rows = ledger.where(F.col(PROFILE) == profile).select(*LEDGER_FIELDS)
    return ranked_slice(rows, newest_first(rows), offset, limit)


def profile_active(ledger: DataFrame, profile: str) -> DataFrame:
    """All uncancelled rows of one profile."""
    return ledger.where((F.col(PROFILE) == profile) & not_cancelled()).select(*LEDGER_FIELDS)


def owner_active(ledger: DataFrame, owner: str) -> DataFrame:
    """All uncancelled rows of one owning profile (``bs_profile_id``)."""
    return ledger.where((F.col("bs_profile_id") == owner) & not_cancelled()).select(*LEDGER_FIELDS)


def profile_bonus_type(ledger: DataFrame, profile: str, bonus_type: str) -> DataFrame:
    """Uncancelled rows of one profile and one bonus type."""
    return ledger.where(
        (F.col(PROFILE) == profile) & (F.col("bonus_type_id") == bonus_type) & not_cancelled()
    ).select(*LEDGER_FIELDS)


def profile_unexpired(ledger: DataFrame, profile: str, as_of) -> DataFrame:
    """A profile's rows with an expiry on or after ``as_of``; cancelled rows stay."""
    return ledger.where(
        (F.col(PROFILE) == profile) & (F.col("date_of_expire") >= _date_literal(as_of))
    ).select(*LEDGER_FIELDS)


def quota_counts(ledger: DataFrame, registrar_type: str) -> DataFrame:
    """Count of first-row, uncancelled rows per quota for one document type."""
    return (
        ledger.where(
            (F.col("registrar_type_id") == registrar_type) & not_cancelled()
            & (F.col("row") == 1) & F.col("bs_quota_id").isNotNull())
        .groupBy("bs_quota_id")
        .agg(F.count(F.lit(1)).alias("_count_bs_quota_id"))
    )


def by_registrar(ledger: DataFrame, registrar_type: str, registrar_id: str) -> DataFrame:
    """All rows of one registering document; NULL never matches."""
    return ledger.where(
        (F.col("registrar_type_id") == registrar_type) & (F.col("registrar_id") == registrar_id)
    ).select(*LEDGER_FIELDS)


def global_page(ledger: DataFrame, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of the whole ledger, newest first, with positions."""
    rows = ledger.select(*LEDGER_FIELDS)
    return ranked_slice(rows, newest_first(rows), offset, limit)


def by_id(ledger: DataFrame, ledger_id: str) -> DataFrame:
    """At most one row whose id equals ``ledger_id``; replays may hold several, any one is returned."""
    return ledger.where(F.col("id") == ledger_id).select(*LEDGER_FIELDS).limit(1)


def list_page(ledger: DataFrame, limit: int = 100, offset: int = 0, order: str = "desc",
              order_by: str = "date") -> DataFrame:
    """Rows ordered by ``order_by`` in either direction, NULLs last, ties by id then the rest."""
    if not 1 <= limit <= 10000:
        raise ValueError("limit must lie in 1..10000")
    if order not in ("asc", "desc"):
        raise ValueError("order must be 'asc' or 'desc'")
    if order_by not in LEDGER_FIELDS:
        raise ValueError(f"unknown ledger column {order_by!r}")
    rows = ledger.select(*LEDGER_FIELDS)
    key = F.col(order_by).desc_nulls_last() if order == "desc" else F.col(order_by).asc_nulls_last()
    return ranked_slice(rows, total_order(rows, [key, F.col("id").asc_nulls_last()]), offset, limit)


def top_balances(ledger: DataFrame, limit: int = 100, date_from=None, date_to=None) -> DataFrame:
    """Rows with the largest amounts, per row (not per profile)."""
    rows = date_range_filter(ledger, date_from, date_to).where(F.col("amount").isNotNull())
    rows = rows.select(*LEDGER_FIELDS)
    order = total_order(rows, [F.col("amount").desc(), F.col("id").asc_nulls_last()])
    return ranked_slice(rows, order, 0, limit).select("position", "id", PROFILE, "amount", "date")


def keyset_page(ledger: DataFrame, after: str | None, b: int) -> DataFrame:
    """The first ``b`` rows with id greater than ``after`` (all ids when ``after`` is None)."""
    rows = ledger.where(F.col("id").isNotNull())
    if after is not None:
        rows = rows.where(F.col("id") > F.lit(after))
    rows = rows.select(*LEDGER_FIELDS)
    return ranked_slice(rows, total_order(rows, [F.col("id").asc()]), 0, b)


def filter_date_range(ledger: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Rows whose date lies in the optional range, with the midnight rule on the upper bound."""
    return date_range_filter(ledger, date_from, date_to).select(*LEDGER_FIELDS)


def filter_amount_range(ledger: DataFrame, lo: int, hi: int, limit: int) -> DataFrame:
    """First ``limit`` rows with ``lo <= amount <= hi`` by amount then id, with positions."""
    rows = ledger.where(F.col("amount").between(lo, hi)).select(*LEDGER_FIELDS)
    order = total_order(rows, [F.col("amount").asc(), F.col("id").asc_nulls_last()])
    return ranked_slice(rows, order, 0, limit).select("position", "id", "amount")


def count_positive(ledger: DataFrame) -> DataFrame:
    """One row: the number of rows with a positive amount."""
    return ledger.agg(F.count(F.when(F.col("amount") > 0, F.lit(1))).alias("positive"))


def filter_recent(ledger: DataFrame, as_of, days: int = 7, limit: int = 100) -> DataFrame:
    """Newest rows dated on or after ``as_of - days`` at midnight."""
    start = F.date_sub(_date_literal(as_of), int(days)).cast("timestamp_ntz")
    rows = ledger.where(F.col("date") >= start).select(*LEDGER_FIELDS)
    return ranked_slice(rows, newest_first(rows), 0, limit)
