"""Aggregate reports over the ledger, the outbox and recorded timings.

All aggregates are declared with ``groupBy().agg()`` so Spark plans a partial
(map-side) aggregate before the shuffle: a profile or document type holding a
third of the rows costs one partial row per task, not a hot reducer.
Sums of the integer amount are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.ordinal import exact_group_median
from ledgerforge.operators.layouts import bucket_expr
from ledgerforge.operators.ledger_reads import _date_literal, date_range_filter, not_cancelled

PROFILE = "accounted_for_bs_profile_id"


def _amount64():
    return F.col("amount").cast("long")


def count_rows(ledger: DataFrame, date_from=None, date_to=None) -> DataFrame:
    return date_range_filter(ledger, date_from, date_to).agg(F.count(F.lit(1)).alias("count"))


def sum_amount(ledger: DataFrame, date_from=None, date_to=None) -> DataFrame:
    return date_range_filter(ledger, date_from, date_to).agg(F.sum(_amount64()).alias("sum_amount"))


def avg_amount(ledger: DataFrame, date_from=None, date_to=None) -> DataFrame:
    return date_range_filter(ledger, date_from, date_to).agg(
        F.avg(F.col("amount").cast("double")).alias("avg_amount"))


def min_amount(ledger: DataFrame, date_from=None, date_to=None) -> DataFrame:
    return date_range_filter(ledger, date_from, date_to).agg(F.min("amount").alias("min_amount"))


def max_amount(ledger: DataFrame, date_from=None, date_to=None) -> DataFrame:
    return date_range_filter(ledger, date_from, date_to).agg(F.max("amount").alias("max_amount"))


def by_registrar_type(ledger: DataFrame, limit: int = 100, date_from=None, date_to=None) -> DataFrame:
    """Count and total per non-NULL document type, largest count first, with rank."""
    groups = (
        date_range_filter(ledger, date_from, date_to)
        .where(F.col("registrar_type_id").isNotNull())
        .groupBy("registrar_type_id")
        .agg(F.count(F.lit(1)).alias("count"), F.sum(_amount64()).alias("total_amount"))
    )
    order = [F.col("count").desc(), F.col("registrar_type_id").asc()]
    top = groups.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "registrar_type_id", "count", "total_amount")


def by_date(ledger: DataFrame, limit: int = 100, date_from=None, date_to=None) -> DataFrame:
    """Count and total per calendar day of a non-NULL date, newest ``limit`` days."""
    groups = (
        date_range_filter(ledger, date_from, date_to)
        .where(F.col("date").isNotNull())
        .groupBy(F.to_date("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("count"), F.sum(_amount64()).alias("total_amount"))
    )
    return groups.orderBy(F.col("day").desc()).limit(limit)


def profile_bonus_summary(ledger: DataFrame, as_of) -> DataFrame:
    """Per profile: uncancelled rows, credits, debits, net and credits still valid on ``as_of``."""
    amount = _amount64()
    valid = F.col("date_of_expire").isNull() | (F.col("date_of_expire") >= _date_literal(as_of))
    credits = F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0).cast("long"))
    debits = F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0).cast("long"))
    valid_credits = F.coalesce(F.sum(F.when((amount > 0) & valid, amount)), F.lit(0).cast("long"))
    return (
        ledger.where(not_cancelled())
        .groupBy(F.col(PROFILE).alias("profile"))
        .agg(F.count(F.lit(1)).alias("rows"), credits.alias("credits"),
             debits.alias("debits"), valid_credits.alias("valid_credits"))
        .select("profile", "rows", "credits", "debits",
                (F.col("credits") + F.col("debits")).alias("net"), "valid_credits")
    )


def lag_seconds_floor() -> "F.Column":
    """Whole seconds from created_at to ingested_at, rounded down (negatives allowed)."""
    micros = F.expr("timestampdiff(MICROSECOND, created_at, ingested_at)")
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def lag_seconds_exact() -> "F.Column":
    micros = F.expr("timestampdiff(MICROSECOND, created_at, ingested_at)")
    return micros.cast("double") / F.lit(1_000_000.0)


def delivery_lag(ledger: DataFrame, width: int = 5) -> DataFrame:
    """Histogram of delivery lag in bins of ``width`` seconds; one row per non-empty bin."""
    if width <= 0:
        raise ValueError("width must be positive")
    lag = lag_seconds_floor()
    return (
        ledger.where(F.col("created_at").isNotNull() & F.col("ingested_at").isNotNull())
        .select((F.floor(lag / F.lit(width)) * F.lit(width)).cast("long").alias("bin_start"))
        .groupBy("bin_start").agg(F.count(F.lit(1)).alias("rows"))
    )


def delivery_lag_percentiles(ledger: DataFrame, percentiles=(0.5, 0.9, 0.99, 0.999),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate lag percentiles (mergeable sketch, rank error about rows/accuracy) and exact row count."""
    ps = [float(p) for p in percentiles]
    if not ps or any(not 0.0 < p < 1.0 for p in ps):
        raise ValueError("percentiles must lie in (0, 1)")
    lags = ledger.where(F.col("created_at").isNotNull() & F.col("ingested_at").isNotNull()) \
        .select(lag_seconds_exact().alias("lag_s"))
    summary = lags.agg(
        F.percentile_approx("lag_s", F.array(*[F.lit(p) for p in ps]), accuracy).alias("values"),
        F.count(F.lit(1)).alias("rows"))
    return summary.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("values"))),
        "rows",
    ).select(F.col("col.p").alias("p"), F.col("col.values").alias("lag_s"), "rows")


def latency_summary(timings: DataFrame) -> DataFrame:
    """Per label: n, min, max, mean and interpolated median of non-NULL durations."""
    stats = timings.groupBy("label").agg(
        F.count("duration_ms").alias("n"),
        F.min("duration_ms").alias("min_ms"),
        F.max("duration_ms").alias("max_ms"),
        F.avg("duration_ms").alias("avg_ms"))
    medians = exact_group_median(timings, ["label"], "duration_ms", "median_ms")
    return stats.join(medians, "label", "left").select(
        "label", "n", "min_ms", "max_ms", "avg_ms", "median_ms")


def queue_status(outbox: DataFrame) -> DataFrame:
    """Backlog per operation type plus a total row (operation_type NULL)."""
    aggs = [
        F.count(F.lit(1)).alias("items"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.min("created_at").alias("oldest_created_at"),
        F.max("created_at").alias("newest_created_at"),
    ]
    per_type = outbox.where(F.col("operation_type").isNotNull()).groupBy("operation_type").agg(*aggs)
    total = outbox.agg(*aggs).select(F.lit(None).cast("string").alias("operation_type"), "*")
    return per_type.unionByName(total)


def outbox_ages(outbox: DataFrame, as_of) -> DataFrame:
    """Age in seconds at ``as_of`` of the items waiting by then, per operation type and in total (type NULL)."""
    until = F.lit(as_of).cast("timestamp_ntz")
    items = outbox.where(F.col("created_at") <= until).select(
        "operation_type", (F.timestamp_diff("MICROSECOND", F.col("created_at"), until) / F.lit(1e6)).alias("age_s"))
    stats = [F.count(F.lit(1)).alias("items"), F.min("age_s").alias("min_age_s"),
             F.avg("age_s").alias("avg_age_s"), F.max("age_s").alias("max_age_s")]
    typed = items.where(F.col("operation_type").isNotNull())
    total = items.withColumn("operation_type", F.lit(None).cast("string"))
    medians = exact_group_median(typed.unionByName(total), ["operation_type"], "age_s", "median_age_s")
    ages = typed.groupBy("operation_type").agg(*stats).unionByName(
        items.agg(*stats).select(F.lit(None).cast("string").alias("operation_type"), "*"))
    same_type = ages["operation_type"].eqNullSafe(medians["operation_type"])
    return ages.join(medians, same_type, "left").select(
        ages["operation_type"], "items", "min_age_s", "avg_age_s", "median_age_s", "max_age_s")


def store_stats(ledger: DataFrame, outbox: DataFrame, key_registry: DataFrame,
                amount_checks: DataFrame) -> DataFrame:
    """Row counts of the ledger and its side tables, with outbox extremes on the outbox row."""
    none_long = F.lit(None).cast("long")
    none_ts = F.lit(None).cast("timestamp_ntz")

    def plain(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", none_long.alias("min_id"),
            none_long.alias("max_id"), none_ts.alias("oldest_created_at"),
            none_ts.alias("newest_created_at"))

    queue = outbox.agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.min("created_at").alias("oldest_created_at"),
        F.max("created_at").alias("newest_created_at"),
    ).select(F.lit("outbox").alias("table_name"), "*")
    return (plain(ledger, "bonus_registry").unionByName(queue)
            .unionByName(plain(key_registry, "key_registry"))
            .unionByName(plain(amount_checks, "amount_checks")))


def bucket_of(column, buckets: int):
    """The layout's hash bucket in 0..buckets-1; equal values share a bucket, NULL has one fixed bucket."""
    return bucket_expr(column, buckets)


def bucket_distribution(ledger: DataFrame, key: str = PROFILE, buckets: int = 32) -> DataFrame:
    """Rows and percent of the total per non-empty hash bucket of ``key``."""
    if buckets not in (16, 32, 64, 128):
        raise ValueError("buckets must be 16, 32, 64 or 128")
    counts = ledger.groupBy(bucket_of(key, buckets).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    # At most `buckets` rows reach this window.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("bucket", "rows", F.round(F.lit(100.0) * F.col("rows") / total, 2).alias("percent"))
