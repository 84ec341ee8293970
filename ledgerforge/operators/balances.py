"""Running balances of ledger profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balance_as_of(ledger: DataFrame, as_of) -> DataFrame:
    """Each profile's balance on every day up to ``as_of`` on which it changes, and on ``as_of`` itself.

    Movements that are not cancelled count from their day: that of ``date``,
    else of ``created_at``. A credit with an expiry date stops counting the day
    after it, and never counts if it expired before its day. Rows with neither
    date never count. Movements are summed per profile and day before the
    running sum, so even the busiest profile has at most one row a day there.
    """
    until = F.lit(as_of).cast("date")
    day = F.coalesce(F.to_date("date"), F.to_date("created_at"))
    ends = F.when(F.col("amount") > 0, F.col("date_of_expire"))
    moves = ledger.where(~F.col("cancelled")).select(
        F.col("accounted_for_bs_profile_id").alias("profile"), day.alias("starts"), ends.alias("ends"),
        F.coalesce(F.col("amount").cast("long"), F.lit(0)).alias("amount"),
    ).where((F.col("starts") <= until) & (F.col("ends").isNull() | (F.col("ends") >= F.col("starts"))))

    def change(on, added, expired):
        return F.struct(on.alias("day"), added.alias("added"), expired.alias("expired"))

    none = F.lit(0).cast("long")
    changes = F.array(change(F.col("starts"), F.col("amount"), none),
                      change(F.date_add("ends", 1), none, F.col("amount")),
                      change(until, none, none))
    days = (moves.select("profile", F.inline(F.filter(changes, lambda c: c["day"] <= until)))
            .groupBy("profile", "day").agg(F.sum("added").alias("added"), F.sum("expired").alias("expired")))
    so_far = Window.partitionBy("profile").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum(F.col("added") - F.col("expired")).over(so_far))
