"""Outbox and broker ingestion with Structured Streaming.

Sources are Parquet folders read with ``readStream`` (any file-based or
message source with the same columns works the same way). Each micro-batch
is processed in ``foreachBatch`` and every output of batch ``b`` is written
to its own ``_batch=b`` folder with overwrite: a replay of a batch after a
crash rewrites exactly its own outputs, so a restart from the checkpoint
neither loses nor duplicates rows.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerforge.functions import payload as P
from ledgerforge.functions.ordinal import with_row_number
from ledgerforge.streaming.guarded import write_outputs
from ledgerforge.sources.schemas import LEDGER_COLUMNS, LEDGER_FIELDS, OUTBOX_SCHEMA, ledger_schema

LEDGER_DIR = "bonus_registry"
REJECT_DIR = "rejected"
DRAINED_DIR = "drained"
METRICS_DIR = "batch_metrics"


def decode_outbox(outbox: DataFrame) -> DataFrame:
    """Every item with decoded flag, reason and the typed ledger fields (NULL when not decoded).

    The payload is parsed once per row in a first projection; the 51 field
    extractions then read that parsed value instead of re-parsing the text.
    """
    decoded, reason, values = P.outbox_decode_columns()
    parsed = outbox.select(F.col("id").alias("outbox_id"), "operation_type", "payload",
                           values.alias("_values"))
    flagged = parsed.select("*", P.outbox_flags(F.col("operation_type"), F.col("_values"),
                                                F.col("payload")).alias("_flags"))
    names = [n for n in LEDGER_FIELDS if n != "ingested_at"]
    ok = F.col("_flags.decoded")
    fields = [F.when(ok, c).alias(n) for c, n in zip(P.ledger_values(F.col("_values")), names)]
    return flagged.select("outbox_id", "operation_type", "payload", ok.alias("decoded"),
                          F.col("_flags.reason").alias("reason"), *fields)


def payload_decode(outbox: DataFrame) -> DataFrame:
    return decode_outbox(outbox).drop("payload")


def replay_report(outbox: DataFrame) -> DataFrame:
    """Decoded items carrying the same non-empty ledger id as an earlier item."""
    items = decode_outbox(outbox).where(F.col("decoded") & (F.col("id") != F.lit(""))).select(
        "outbox_id", F.col("id").alias("ledger_id"), "payload")
    first = items.groupBy("ledger_id").agg(
        F.min_by(F.struct("outbox_id", "payload"), "outbox_id").alias("_first"))
    return items.join(first, "ledger_id").where(F.col("outbox_id") != F.col("_first.outbox_id")).select(
        "outbox_id", "ledger_id", F.col("_first.outbox_id").alias("first_outbox_id"),
        (F.col("payload") == F.col("_first.payload")).alias("same_payload"))


def _ledger_struct(rows: DataFrame) -> F.Column:
    """The ``values`` object of a payload: every ledger column but ingested_at, NULLs kept."""
    parts = []
    for name, dtype, _ in LEDGER_COLUMNS:
        if name == "ingested_at":
            continue
        col = F.col(name)
        if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
            col = F.date_format(col.cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
        parts.append(col.alias(name))
    return F.struct(*parts)


def enqueue(rows: DataFrame, first_id: int = 1) -> DataFrame:
    """Outbox INSERT items for ledger rows; ids rise in created_at order, ties by ledger id."""
    body = F.to_json(F.struct(F.lit("bonus_registry").alias("table"), _ledger_struct(rows).alias("values")),
                     {"ignoreNullFields": "false"})
    items = rows.select(body.alias("payload"), "created_at", "id")
    numbered = with_row_number(items, [F.col("created_at").asc_nulls_last(), F.col("id").asc_nulls_last(),
                                       F.col("payload").asc()], "_rank")
    return numbered.select((F.col("_rank") + F.lit(first_id - 1)).alias("id"),
                           F.lit("INSERT").alias("operation_type"), "payload", "created_at")


def _batch_path(base: str, kind: str, batch_id: int) -> str:
    return os.path.join(base, kind, f"_batch={batch_id}")


def _write_batch(df: DataFrame, base: str, kind: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(base, kind, batch_id))


def drain_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Decode one micro-batch, append its INSERT rows, and set aside the rest with a reason.

    Its rows and errors are observed while the list of drained items is written.
    """
    started, seen = time.time(), Observation(f"drain-{batch_id}")
    decoded = decode_outbox(batch).persist()
    try:
        drained = decoded.observe(seen, F.count(F.lit(1)).alias("rows"), F.count(F.when(~F.col("decoded"), 1)).alias("errors"))
        write_outputs({
            _batch_path(target, LEDGER_DIR, batch_id): decoded.where("decoded").select(
                "outbox_id", *[c for c in LEDGER_FIELDS if c != "ingested_at"], P.load_time_ntz().alias("ingested_at")),
            _batch_path(target, REJECT_DIR, batch_id): decoded.where(~F.col("decoded")).select(
                "outbox_id", "operation_type", "payload", "reason"),
            _batch_path(target, DRAINED_DIR, batch_id): drained.select("outbox_id", F.lit(batch_id).alias("batch_id")),
        })
    finally:
        decoded.unpersist()
    record_metrics(batch.sparkSession, target, batch_id, seen.get["rows"], seen.get["errors"], time.time() - started)


METRICS_SCHEMA = ("batch_id bigint, rows bigint, errors bigint, duration_s double, "
                  "rows_per_s double, finished_at_epoch_s double")


def record_metrics(spark: SparkSession, target: str, batch_id: int, rows: int, errors: int,
                   duration: float) -> None:
    """One metrics row per micro-batch: rows, errors, duration and rate."""
    rate = rows / duration if duration > 0 else None
    row = [(int(batch_id), int(rows), int(errors), float(duration), rate, time.time())]
    _write_batch(spark.createDataFrame(row, METRICS_SCHEMA), target, METRICS_DIR, batch_id)


def drain_outbox(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                 glob: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Start the drain; with ``available_now`` it processes what is there and stops."""
    reader = spark.readStream.schema(OUTBOX_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: drain_batch(df, batch_id, target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def drained_rows(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType([T.StructField("outbox_id", T.LongType()), *ledger_schema().fields])
    return spark.read.schema(schema).parquet(os.path.join(target, LEDGER_DIR))


def batch_metrics(spark: SparkSession, target: str) -> DataFrame:
    """Per-batch metrics with the running average rate over batches so far."""
    metrics = spark.read.schema(METRICS_SCHEMA).parquet(os.path.join(target, METRICS_DIR))
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return metrics.select(
        "batch_id", "rows", "errors", "duration_s", "rows_per_s",
        (F.sum("rows").over(so_far) / F.sum("duration_s").over(so_far)).alias("avg_rows_per_s"))
