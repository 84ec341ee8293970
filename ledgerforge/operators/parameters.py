"""Parameter discovery for the ledger workload queries.

Benchmarks of point and range reads need parameters that hit data. These
functions find, with filtered aggregates, parameter tuples for which each
workload query returns rows; the busiest tuple first, ties by value. Each
returns at most ``limit`` rows (a top-k report), computed by partial
aggregation and a top-k, never by collecting groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.operators.ledger_reads import _date_literal, not_cancelled

PROFILE = "accounted_for_bs_profile_id"

# As-of date used when a query needs one and the caller gives none; a fixed
# date keeps results reproducible (the clock is never read).
DEFAULT_AS_OF = "2025-01-01"


def _busiest(df: DataFrame, cols: list[str], limit: int) -> DataFrame:
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("hits"))
    return counted.orderBy(F.col("hits").desc(), *[F.col(c).asc() for c in cols]).limit(limit)


def document_debit_params(ledger: DataFrame, as_of=DEFAULT_AS_OF, limit: int = 50) -> DataFrame:
    cols = ["doc_to_track_id", "doc_to_track_type_id", PROFILE, "bonus_type_id"]
    rows = ledger.where(
        (F.col("amount") < 0) & not_cancelled()
        & (F.col("date_of_expire").isNull() | (F.col("date_of_expire") >= _date_literal(as_of))))
    rows = rows.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    return _busiest(rows, cols, limit)


def profile_params(ledger: DataFrame, limit: int = 50) -> DataFrame:
    return _busiest(ledger.where(F.col(PROFILE).isNotNull()), [PROFILE], limit)


def active_profile_params(ledger: DataFrame, limit: int = 50) -> DataFrame:
    return _busiest(ledger.where(F.col(PROFILE).isNotNull() & not_cancelled()), [PROFILE], limit)


def owner_params(ledger: DataFrame, limit: int = 50) -> DataFrame:
    return _busiest(ledger.where(F.col("bs_profile_id").isNotNull() & not_cancelled()),
                    ["bs_profile_id"], limit)


def profile_bonus_type_params(ledger: DataFrame, limit: int = 50) -> DataFrame:
    rows = ledger.where(F.col(PROFILE).isNotNull() & F.col("bonus_type_id").isNotNull() & not_cancelled())
    return _busiest(rows, [PROFILE, "bonus_type_id"], limit)


def unexpired_profile_params(ledger: DataFrame, as_of=DEFAULT_AS_OF, limit: int = 50) -> DataFrame:
    rows = ledger.where(F.col(PROFILE).isNotNull() & (F.col("date_of_expire") >= _date_literal(as_of)))
    return _busiest(rows, [PROFILE], limit)


def quota_type_params(ledger: DataFrame, limit: int = 50) -> DataFrame:
    rows = ledger.where(F.col("registrar_type_id").isNotNull() & not_cancelled()
                        & (F.col("row") == 1) & F.col("bs_quota_id").isNotNull())
    return _busiest(rows, ["registrar_type_id"], limit)


def registrar_params(ledger: DataFrame, limit: int = 50) -> DataFrame:
    rows = ledger.where(F.col("registrar_type_id").isNotNull() & F.col("registrar_id").isNotNull())
    return _busiest(rows, ["registrar_type_id", "registrar_id"], limit)


def id_params(ledger: DataFrame, limit: int = 50) -> DataFrame:
    return _busiest(ledger.where(F.col("id").isNotNull()), ["id"], limit)


def discover_parameters(ledger: DataFrame, as_of=DEFAULT_AS_OF, limit: int = 50) -> DataFrame:
    """Up to ``limit`` non-empty parameter tuples per workload query: ``query, rank, params`` (JSON) and ``hits``.

    The ledger is read once: all queries' parameters are grouping sets of one aggregate, which counts
    for each tuple the rows that each query would return.
    """
    debit = (F.col("amount") < 0) & not_cancelled() & (
        F.col("date_of_expire").isNull() | (F.col("date_of_expire") >= _date_literal(as_of)))
    quota = not_cancelled() & (F.col("row") == 1) & F.col("bs_quota_id").isNotNull()
    queries = {
        "document_debits": (["doc_to_track_id", "doc_to_track_type_id", PROFILE, "bonus_type_id"], debit),
        "profile_page": ([PROFILE], F.lit(True)),
        "profile_active": ([PROFILE], not_cancelled()),
        "owner_active": (["bs_profile_id"], not_cancelled()),
        "profile_bonus_type": ([PROFILE, "bonus_type_id"], not_cancelled()),
        "profile_unexpired": ([PROFILE], F.col("date_of_expire") >= _date_literal(as_of)),
        "quota_counts": (["registrar_type_id"], quota),
        "by_registrar": (["registrar_type_id", "registrar_id"], F.lit(True)),
        "by_id": (["id"], F.lit(True)),
    }
    columns = sorted({name for names, _ in queries.values() for name in names})
    sets = sorted({tuple(sorted(names)) for names, _ in queries.values()})
    flagged = ledger.select(*columns, *[fits.alias(f"_{query}") for query, (_, fits) in queries.items()])
    counted = flagged.groupingSets([[F.col(name) for name in names] for names in sets], *columns).agg(
        F.grouping_id().alias("_set"), *[F.count_if(f"_{query}").alias(f"_{query}") for query in queries])

    found = []
    for query, (names, _) in queries.items():
        # A bit of the grouping id is set for each column that is not part of the set.
        own = sum(1 << place for place, name in enumerate(reversed(columns)) if name not in names)
        fits = (F.col("_set") == own) & (F.col(f"_{query}") > 0) & ~F.greatest(*[F.col(name).isNull() for name in [*names, names[0]]])
        found.append(F.when(fits, F.struct(F.lit(query).alias("query"), F.to_json(F.struct(*names)).alias("params"),
                                           F.col(f"_{query}").alias("hits"))))
    tuples = counted.select(F.explode(F.array_compact(F.array(*found))).alias("t")).select("t.*")
    # Each task passes on only its own best tuples of a query, since the rank is limited.
    order = Window.partitionBy("query").orderBy(F.desc("hits"), "params")
    return tuples.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select(
        "query", "rank", "params", "hits")


def first_value(df: DataFrame, column: str):
    """The first row's ``column`` of a small, ordered parameter frame (None when empty)."""
    row = df.select(column).first()
    return None if row is None else row[0]


def first_row(df: DataFrame):
    return df.first()
