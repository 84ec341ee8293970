"""Global row numbering and order statistics without a single-partition window.

``row_number() OVER (ORDER BY k)`` moves every row into one task. Here the
rows are range-partitioned on the order key, sorted inside each partition and
written once to the shared folder with their place there. Each partition's row
count (one small row per partition) gives a prefix offset, which is broadcast
back. Counts and rows must come from that one written table: range boundaries
are sampled, so partitioning the rows a second time could draw others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.session import work_dir

_PART = "_lf_part"
_LOCAL = "_lf_local"
_COUNT = "_lf_count"
_OFFSET = "_lf_offset"


def _order_columns(order_by) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    path = f"{work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_number(df: DataFrame, order_by, name: str = "row_number",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order ``order_by``.

    ``order_by`` holds column names (ascending, NULLs last) or sort Columns and
    should be a unique key; among exact ties the numbering is arbitrary.
    """
    spark = df.sparkSession
    parts = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    order = _order_columns(order_by)
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = (
        ordered
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    tagged = written(placed, "row_number")
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    # At most `parts` rows: the cumulative window runs on a tiny frame.
    prefix = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_COUNT).over(prefix), F.lit(0)).alias(_OFFSET))
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1)).cast("long"))
        .drop(_PART, _LOCAL, _OFFSET)
    )


# Up to this many rows a top-k runs as one bounded TakeOrderedAndProject;
# beyond it, rows are numbered across range partitions instead.
TOP_K_LIMIT = 100_000


def first_rows(df: DataFrame, order_by, k: int, position: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order_by`` order, optionally numbered 1..k.

    Small ``k`` uses a top-k (each task keeps its best ``k``, one task merges
    them); a large ``k`` would put too many rows in that one task, so the rows
    are numbered with ``with_row_number`` and filtered instead.
    """
    order = _order_columns(order_by)
    if k <= TOP_K_LIMIT:
        top = df.orderBy(*order).limit(k)
        if position is None:
            return top
        return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))
    numbered = with_row_number(df, order, position or "_lf_position")
    kept = numbered.where(F.col(position or "_lf_position") <= k)
    return kept if position else kept.drop("_lf_position")


def exact_group_median(df: DataFrame, group_cols: list[str], value_col: str,
                       name: str = "median") -> DataFrame:
    """Interpolated median of ``value_col`` per group, NULL values skipped.

    Rows are numbered in (group, value) order across range partitions, so a
    group holding a third of all rows is still split over many tasks; only
    the one or two middle rows per group are kept.
    """
    values = df.where(F.col(value_col).isNotNull()).select(*group_cols, value_col)
    numbered = with_row_number(values, [*group_cols, value_col], "_lf_rn")
    renamed = [F.col(c).alias(f"_lf_g{i}") for i, c in enumerate(group_cols)]
    bounds = numbered.groupBy(*renamed).agg(
        F.min("_lf_rn").alias("_lf_first"), F.count(F.lit(1)).alias("_lf_n"))
    cond = None
    for i, c in enumerate(group_cols):
        term = F.col(c).eqNullSafe(F.col(f"_lf_g{i}"))
        cond = term if cond is None else cond & term
    ranked = numbered.join(bounds, cond).select(
        *group_cols, value_col,
        (F.col("_lf_rn") - F.col("_lf_first")).alias("_lf_rank"), "_lf_n")
    lo = F.floor((F.col("_lf_n") - 1) / 2)
    hi = F.ceil((F.col("_lf_n") - 1) / 2)
    middle = ranked.where((F.col("_lf_rank") == lo) | (F.col("_lf_rank") == hi))
    return middle.groupBy(*group_cols).agg(F.avg(F.col(value_col).cast("double")).alias(name))
