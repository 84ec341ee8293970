"""Row sampling, previews and replay removal.

``sample_exact`` is reproducible for a seed whatever the files or partitions are. Rows are known by a
hash of their content and counted; each copy has a uniform draw and the ``k`` smallest draws win. The
smallest draws of a repeated row are made directly, so a row costs at most ``k`` draws however often it
occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions import draws
from ledgerforge.functions.ordinal import first_rows, written


def content_hash(columns: list[str]):
    return F.xxhash64(*[F.col(c) for c in columns])


def smallest_draws(copies: DataFrame, k: int, seed: int) -> DataFrame:
    """Of the uniform draws of all copies, each row's ``k`` smallest: ``_h, _copy, _u``.

    ``copies`` holds ``_h`` and the number of ``_copies``. The least of c uniform draws is
    1 - (1 - v)^(1/c) for one uniform v, and what lies above it are c - 1 uniform draws again.
    """
    numbered = copies.select("_h", "_copies", F.explode(F.sequence(
        F.lit(1).cast("long"), F.least(F.col("_copies"), F.lit(k)))).alias("_copy"))
    above = F.log1p(-draws.uniform(seed, "sample_exact", "u", ["_h", "_copy"])) / (F.col("_copies") - F.col("_copy") + 1)
    single = numbered.where("_copies = 1").withColumn("_above", above)
    repeated = numbered.where("_copies > 1").withColumn("_above", F.sum(above).over(Window.partitionBy("_h").orderBy("_copy")))
    return single.unionByName(repeated).select("_h", "_copy", (-F.expm1("_above")).alias("_u"))


def sample_exact(df: DataFrame, k: int, seed: int) -> DataFrame:
    """``min(k, rows)`` rows drawn uniformly without replacement (each copy counted separately).

    Only hashes are ranked; the rows are fetched for the chosen ones.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    if k == 0:
        return df.limit(0)
    cols = df.columns
    copies = df.select(content_hash(cols).alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_copies"))
    chosen = written(first_rows(smallest_draws(copies, k, seed), ["_u", "_h", "_copy"], k).groupBy("_h").agg(
        F.count(F.lit(1)).alias("_times")), "sample")
    rows = df.withColumn("_h", content_hash(cols)).join(chosen, "_h").groupBy("_h").agg(
        F.first(F.struct(*cols)).alias("_row"), F.first("_times").alias("_times"))
    repeated = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))
    return rows.select("_row", repeated.alias("_copy")).select(*[F.col("_row")[name].alias(name) for name in cols])


def sample_fraction(total_rows: int, k: int) -> float:
    """Sampling percent: 150 * k / rows clamped to [0.5, 100]."""
    if total_rows <= 0:
        return 100.0
    return min(100.0, max(0.5, 150.0 * k / total_rows))


def sample_percent(df: DataFrame, k: int, seed: int) -> DataFrame:
    """About ``k`` rows by an independent per-row draw; an exact draw when the fraction keeps none."""
    total = df.count()
    fraction = sample_fraction(total, k) / 100.0
    kept = df.where(F.rand(seed) < F.lit(fraction)).limit(k)
    if kept.limit(1).count() == 0:
        return sample_exact(df, k, seed)
    return kept


def scan_preview(df: DataFrame, k: int = 100) -> DataFrame:
    """Up to ``k`` rows, whichever come first."""
    return df.limit(k)


def dedupe_replays(ledger: DataFrame) -> DataFrame:
    """One row per non-NULL id: the copy ingested first (NULL last), plus ``copies``.

    Ids are counted first, which moves nothing but ids. Only rows whose id repeats go through the
    aggregate that picks one of them; all others pass straight through. Rows with a NULL id are kept
    one per row with ``copies`` 1.
    """
    cols = ledger.columns
    repeated = ledger.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id")
    marked = ledger.join(written(repeated, "repeated-ids"), F.col("id") == F.col("_id"), "left")
    order = F.struct(F.col("ingested_at").isNull(), F.col("ingested_at"), *[F.col(c) for c in cols])
    best = marked.where(F.col("_id").isNotNull()).groupBy("_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"),
        F.count(F.lit(1)).alias("copies"))
    kept = best.select(*[F.col(f"_row.{c}").alias(c) for c in cols], "copies")
    alone = marked.where(F.col("_id").isNull()).select(*cols, F.lit(1).cast("long").alias("copies"))
    return kept.unionByName(alone)
