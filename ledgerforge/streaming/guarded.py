"""Guarded ingestion of write requests: at once, in atomic or mixed batches, or as a stream.

Each unit of work (a whole input, or one micro-batch) is classified with
``operators.constraints`` against the key registry plus every key claimed by
earlier units, then writes its outputs into its own ``_batch=b`` folders with
overwrite:

* ``bonus_registry``: accepted requests completed into full ledger rows;
* ``key_registry``: the accepted keys (claims), partitioned by the first character of their hash;
* ``amount_checks``: the accepted amounts;
* ``rejected``: rejected requests with their reason;
* ``saga_status``: one row per saga of the unit;
* ``decisions``: every request's status.

A unit is complete once its entry in ``_complete``, written last, exists. A run
that stopped halfway is taken up again under the same unit number. Claims of a
unit are excluded when that unit is replayed, so a replay after a crash
reproduces its own outputs instead of rejecting itself, and a rerun over the
same input (a new unit) accepts nothing new.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerforge.functions import draws
from ledgerforge.functions.generators import Expression
from ledgerforge.functions.hashing import request_key_hash
from ledgerforge.operators import constraints as C
from ledgerforge.plans.scenarios import complete_records
from ledgerforge.sources import catalog
from ledgerforge.sources.schemas import (
    KEY_REGISTRY_SCHEMA, LEDGER_FIELDS, REGISTRAR_UNIQUE, WRITE_REQUESTS_SCHEMA,
)

SUPPLIED = ["registrar_type_id", "registrar_id", "row", "amount", "bs_profile_id",
            "accounted_for_bs_profile_id", "bonus_type_id"]
# Up to this many distinct keys (about 70 bytes each) are sent to every task that reads claims.
BROADCAST_KEYS = 500_000
ROWS_PER_STAGED_FILE = 1_000_000
CLAIMS_SCHEMA = T.StructType([*KEY_REGISTRY_SCHEMA.fields, T.StructField("exact_key", T.StringType()),
                              T.StructField("_batch", T.LongType()), T.StructField("prefix", T.StringType())])
OUTPUTS = ("bonus_registry", "key_registry", "amount_checks", "rejected", "saga_status", "decisions")


def _unit_path(target: str, kind: str, unit: int) -> str:
    return os.path.join(target, kind, f"_batch={unit}")


def claim_prefix(key_hash: str) -> Column:
    """Claims are stored by the first character of their hash."""
    return F.substring(key_hash, 1, 1)


def prior_claims(spark: SparkSession, target: str, unit: int) -> DataFrame | None:
    """Keys claimed by every other unit already written under ``target``, with their ``prefix``."""
    path = os.path.join(target, "key_registry")
    if not catalog.path_exists(spark, path):
        return None
    return spark.read.schema(CLAIMS_SCHEMA).parquet(path).where(F.col("_batch") != F.lit(unit)).drop("_batch")


def check_arrival_order(spark: SparkSession, requests: DataFrame, unit: int, target: str) -> None:
    """Refuse a unit whose requests are not all later than every earlier unit's.

    Each unit records its highest request_id in a one-row ``_progress``
    entry; the check reads one row per earlier unit.
    """
    this = requests.agg(F.min("request_id").alias("lo"), F.max("request_id").alias("hi")).first()
    path = os.path.join(target, "_progress")
    if this["lo"] is not None and catalog.path_exists(spark, path):
        earlier = spark.read.schema("max_request_id bigint, _batch long").parquet(path) \
            .where(F.col("_batch") != F.lit(unit)).agg(F.max("max_request_id")).first()[0]
        if earlier is not None and this["lo"] <= earlier:
            raise ValueError(f"unit {unit} holds request_id {this['lo']} at or before an earlier unit's "
                             f"{earlier}; requests must arrive in request_id order")
    spark.createDataFrame([(this["hi"],)], "max_request_id bigint").write.mode("overwrite").parquet(
        _unit_path(target, "_progress", unit))


def claims_on(requests: DataFrame, registry: DataFrame, unit: int, target: str) -> DataFrame:
    """What the registry and the other units under ``target`` claim of the keys that ``requests`` ask for.

    The keys of a unit are few beside all claims ever made. Up to ``BROADCAST_KEYS`` of them go to
    every task that reads claims, which then passes on only claims on these keys; nothing else of the
    registry is shuffled. Of the claims made here, only partitions that can hold such keys are read.
    """
    spark = requests.sparkSession
    keys = catalog.stage(spark, requests.select(request_key_hash().alias("wanted")).distinct(), "unit_keys")
    wanted = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
    known = registry.select(*KEY_REGISTRY_SCHEMA.fieldNames(), F.lit(None).cast("string").alias("exact_key"))
    claimed = prior_claims(spark, target, unit)
    if claimed is not None:
        prefixes = [row[0] for row in keys.select(claim_prefix("wanted")).distinct().collect()]
        known = known.unionByName(claimed.where(F.col("prefix").isin(prefixes)).drop("prefix"))
    return known.join(wanted, F.col("key_fields_hash") == F.col("wanted"), "left_semi")


def process_unit(requests: DataFrame, unit: int, target: str, registry: DataFrame, seed: int,
                 require_order: bool = False) -> None:
    """Decide each request on its own and write the unit's outputs."""
    if require_order:
        check_arrival_order(requests.sparkSession, requests, unit, target)
    write_unit(C.classify_requests(requests, claims_on(requests, registry, unit, target)), unit, target, seed)


def write_unit(decided: DataFrame, unit: int, target: str, seed: int) -> None:
    """Write all outputs of one unit from its decided requests, then mark it complete.

    ``decided`` holds the request columns with ``key_hash`` and ``status``, and
    ``batch_no`` where the requests were decided in batches.
    """
    spark = decided.sparkSession
    decided = decided.persist()
    batch = [c for c in ("batch_no",) if c in decided.columns]
    accepted = decided.where(F.col("status") == C.ACCEPTED)
    write_id = draws.uuid4(seed, "guarded", "write_id", "request_id")

    rows = complete_records(accepted.select("request_id", "received_at", *SUPPLIED), seed, "request_id",
                            SUPPLIED, overrides={"created_at": Expression("received_at")})
    outputs = {
        "decisions": decided.select("request_id", "status", "key_hash", *batch),
        "key_registry": accepted.select(
            write_id.alias("id"), F.lit(REGISTRAR_UNIQUE).alias("name_of_uniqueness"),
            F.col("key_hash").alias("key_fields_hash"), F.col("received_at").alias("created_at"), "saga_id",
            "exact_key", claim_prefix("key_hash").alias("prefix")).repartition("prefix"),
        "amount_checks": accepted.select(write_id.alias("id"), F.col("amount").cast("decimal(20,2)").alias("amount"),
                                         "saga_id"),
        "bonus_registry": rows.withColumn("id", write_id).select(*LEDGER_FIELDS),
        "rejected": decided.where(F.col("status") != C.ACCEPTED).select(
            "request_id", "saga_id", F.col("status").alias("reason"), *SUPPLIED),
        "saga_status": decided.groupBy("saga_id").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") == C.ACCEPTED, F.lit(1))).alias("accepted"))
        .select("saga_id", F.when(F.col("accepted") == F.col("requests"), F.lit("committed"))
                .when(F.col("accepted") == 0, F.lit("rolled_back")).otherwise(F.lit("partial")).alias("status"),
                "requests", "accepted"),
    }
    try:
        write_outputs({_unit_path(target, kind, unit): df for kind, df in outputs.items()},
                      {_unit_path(target, "key_registry", unit): ["prefix"]})
    finally:
        decided.unpersist()
    spark.range(1).withColumnRenamed("id", "marker").write.mode("overwrite").parquet(
        _unit_path(target, "_complete", unit))


def write_outputs(outputs: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> None:
    """Overwrite each path with its DataFrame; the writes run as concurrent Spark jobs."""
    partitions = partition_by or {}
    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        futures = [pool.submit(lambda p=path, d=df: d.write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy(*partitions.get(p, [])).parquet(p))
                   for path, df in outputs.items()]
        for f in futures:
            f.result()


def next_unit(spark: SparkSession, target: str) -> int:
    """The number after the last complete unit's."""
    path = os.path.join(target, "_complete")
    if not catalog.path_exists(spark, path):
        return 0
    units = spark.read.schema("marker bigint, _batch long").parquet(path).agg(F.max("_batch")).first()[0]
    return 0 if units is None else int(units) + 1


def guarded_ingest(spark: SparkSession, requests: DataFrame, registry: DataFrame, target: str,
                   seed: int = 0) -> DataFrame:
    """Run one guarded load of ``requests`` into ``target``; returns this run's decisions."""
    unit = next_unit(spark, target)
    process_unit(requests, unit, target, registry, seed)
    return spark.read.parquet(_unit_path(target, "decisions", unit))


def atomic_load(spark: SparkSession, requests: DataFrame, registry: DataFrame, target: str,
                batch_size: int = 10000, seed: int = 0) -> DataFrame:
    """Load whole batches until the first with a violation; returns one row per batch.

    Requests of committed batches reach the ledger and claim their keys; those
    of the rejected batch and of batches not run are set aside with that status.
    """
    unit = next_unit(spark, target)
    batched = C.with_batches(requests, batch_size)
    path = _unit_path(target, "batches", unit)
    C.atomic_outcomes(batched, claims_on(requests, registry, unit, target)).write.mode("overwrite").parquet(path)
    outcomes = spark.read.parquet(path)
    status = F.when(F.col("status") == "committed", F.lit(C.ACCEPTED)).when(
        F.col("status") == "rejected", F.lit(C.BATCH_REJECTED)).otherwise(F.col("status"))
    decided = C.with_keys(batched).join(outcomes.select("batch_no", status.alias("status")), "batch_no")
    write_unit(decided, unit, target, seed)
    return outcomes


def mixed_load(spark: SparkSession, requests: DataFrame, registry: DataFrame, target: str,
               batch_size: int = 10, seed: int = 0) -> DataFrame:
    """Load batches of which duplicates reject the whole, negative amounts one request; returns all decisions."""
    unit = next_unit(spark, target)
    write_unit(C.mixed_batches(requests, claims_on(requests, registry, unit, target), batch_size),
               unit, target, seed)
    return spark.read.parquet(_unit_path(target, "decisions", unit)).select("request_id", "batch_no", "status")


def decisions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("request_id bigint, status string, key_hash string, _batch long").parquet(
        os.path.join(target, "decisions"))


def stage_in_order(spark: SparkSession, requests: DataFrame, folder: str, chunks: int,
                   order: str = "request_id") -> int:
    """Write rows as ``chunks`` ranges of ``order``, oldest first, each in the same number of files.

    A file source lists files by modification time, so writing the ranges one after another makes a
    stream that takes so many files at a time read them in order. Returns the number of files.
    """
    bounds = requests.agg(F.min(order), F.max(order), F.count(order)).first()
    if bounds[0] is None:
        return 1
    lo, hi, rows = (int(value) for value in bounds)
    width = max(1, -(-(hi - lo + 1) // max(1, chunks)))
    files = max(1, rows // chunks // ROWS_PER_STAGED_FILE)
    for start in range(lo, hi + 1, width):
        part = requests.where((F.col(order) >= start) & (F.col(order) < start + width))
        (part.coalesce(1) if files == 1 else part.repartition(files)).write.mode("append").parquet(folder)
    return files


def stream_guarded(spark: SparkSession, source_dir: str, registry: DataFrame, target: str,
                   checkpoint: str, seed: int = 0, files_per_batch: int = 1):
    """Start the continuous guarded load over request files; processes what is there and stops."""
    stream = (spark.readStream.schema(WRITE_REQUESTS_SCHEMA)
              .option("maxFilesPerTrigger", str(files_per_batch)).parquet(source_dir))
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: process_unit(df, batch_id, target, registry, seed,
                                                            require_order=True))
            .trigger(availableNow=True).start())
