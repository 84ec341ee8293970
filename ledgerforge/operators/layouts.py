"""Partition layouts of the ledger, and point reads that prune to one partition.

Layouts are derived columns written with ``partitionBy``:

* ``bucketN``: ``pmod(xxhash64(accounted_for_bs_profile_id), N)`` for N in 16, 32, 64, 128;
* ``month``: ``year * 100 + month`` of ``date``;
* ``prefix2``: the first two characters of ``id``, kept as text;
* ``month_prefix2`` / ``prefix2_month``: both, nested in that order;
* ``none``: unpartitioned.

Writes use a rebalance hint on the partition columns, so adaptive execution
splits a hot partition (one profile may hold a third of the rows) over
several tasks and files instead of one, and each file is sorted by the
layout's key so row-group statistics skip within a partition too. A point
read adds the partition predicate derived from the key, which Catalyst
folds into a literal partition filter: only the matching folder is listed
and read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerforge.sources.schemas import LEDGER_FIELDS, ledger_schema

PROFILE = "accounted_for_bs_profile_id"
BUCKET_COUNTS = (16, 32, 64, 128)
# Row groups get a Bloom filter of their ids, so that a read of one id skips those without it in any layout.
ID_FILTERS = {"parquet.bloom.filter.enabled#id": "true"}
LAYOUTS = ("none", "month", "prefix2", "month_prefix2", "prefix2_month",
           *[f"bucket{n}" for n in BUCKET_COUNTS])


def bucket_expr(column, buckets: int) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.pmod(F.xxhash64(col.cast("string")), F.lit(int(buckets))).cast("int")


def month_expr(column="date") -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return (F.year(col) * 100 + F.month(col)).cast("int")


def prefix_expr(column="id", width: int = 2) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.substring(col, 1, int(width))


def layout_spec(layout: str, width: int = 2) -> list[tuple[str, Column, T.DataType]]:
    """The derived partition columns of a layout: (name, expression, type), outermost first."""
    if layout not in LAYOUTS and not layout.startswith("prefix"):
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    if layout.startswith("bucket"):
        n = int(layout[len("bucket"):])
        if n not in BUCKET_COUNTS:
            raise ValueError("bucket count must be 16, 32, 64 or 128")
        return [("bucket", bucket_expr(PROFILE, n), T.IntegerType())]
    month = ("month", month_expr("date"), T.IntegerType())
    prefix = ("prefix", prefix_expr("id", width), T.StringType())
    return {
        "none": [],
        "month": [month],
        "prefix2": [prefix],
        "month_prefix2": [month, prefix],
        "prefix2_month": [prefix, month],
    }[layout]


def sort_key(layout: str) -> str:
    if layout.startswith("bucket"):
        return PROFILE
    if layout == "month":
        return "date"
    return "id"


def with_layout_columns(df: DataFrame, layout: str, width: int = 2) -> DataFrame:
    return df.withColumns({name: expr for name, expr, _ in layout_spec(layout, width)})


def partition_label(layout: str, width: int = 2) -> Column:
    """Text label of a row's partition, e.g. ``month=202403/prefix=ab``; NULL sources label as null."""
    parts = []
    for name, expr, _ in layout_spec(layout, width):
        parts.append(F.concat(F.lit(f"{name}="), F.coalesce(expr.cast("string"), F.lit("null"))))
    return F.concat_ws("/", *parts) if parts else F.lit("")


def write_layout(df: DataFrame, path: str, layout: str, mode: str = "overwrite", width: int = 2) -> None:
    """Write ledger rows partitioned by the layout's derived columns."""
    spec = layout_spec(layout, width)
    names = [name for name, _, _ in spec]
    shaped = with_layout_columns(df, layout, width)
    if names:
        shaped = shaped.hint("rebalance", *names).sortWithinPartitions(*names, sort_key(layout))
        shaped.write.mode(mode).options(**ID_FILTERS).partitionBy(*names).parquet(path)
    else:
        shaped.sortWithinPartitions(sort_key(layout)).write.mode(mode).options(**ID_FILTERS).parquet(path)


def layout_schema(layout: str, base: T.StructType | None = None, width: int = 2) -> T.StructType:
    """Table schema including partition columns with their declared types (prefixes stay text)."""
    base = base or ledger_schema()
    return T.StructType([*base.fields, *[T.StructField(n, t) for n, _, t in layout_spec(layout, width)]])


def read_layout(spark: SparkSession, path: str, layout: str, width: int = 2) -> DataFrame:
    return spark.read.schema(layout_schema(layout, width=width)).parquet(path)


def with_whole_prefix(table: DataFrame, width: int = 2) -> DataFrame:
    """A table read by its layout, with the prefix of an empty id as text again; partition folders hold it as NULL."""
    return table.withColumn("prefix", F.coalesce("prefix", prefix_expr("id", width))) if "prefix" in table.columns else table


def pruned_lookup(table: DataFrame, layout: str, value: str, width: int = 2) -> DataFrame:
    """Rows whose layout key (profile for buckets, id for prefixes) equals ``value``, reading one partition."""
    spec = dict((n, e) for n, e, _ in layout_spec(layout, width))
    literal = F.lit(value)
    if layout.startswith("bucket"):
        n = int(layout[len("bucket"):])
        cond = (F.col("bucket") == bucket_expr(literal, n)) & (F.col(PROFILE) == literal)
    elif "prefix" in spec:
        # Partition folders hold an empty prefix as NULL.
        stored = F.col("prefix").isNull() if value == "" else F.col("prefix") == prefix_expr(literal, width)
        cond = stored & (F.col("id") == literal)
    else:
        raise ValueError("point reads prune only bucket and prefix layouts")
    return table.where(cond).select(*LEDGER_FIELDS)


def sorted_write(df: DataFrame, path: str, key: str = "id", files: int | None = None) -> None:
    """Rewrite rows range-partitioned and sorted by ``key`` (NULLs last): files cover disjoint ranges."""
    parts = files or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    order = F.col(key).asc_nulls_last()
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.mode("overwrite").options(**ID_FILTERS).parquet(path)
