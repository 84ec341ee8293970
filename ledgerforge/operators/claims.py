"""Key claims against the records they stand for: tracing them, and rebuilding the registry.

Records are first counted per key, so a key that a third of all rows share is
one row by the time its hashes are taken and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions import draws
from ledgerforge.functions.hashing import KEY_FIELDS, bulk_key_hash, request_key_hash
from ledgerforge.sources.schemas import KEY_REGISTRY_SCHEMA, REGISTRAR_UNIQUE


def counted_keys(records: DataFrame) -> DataFrame:
    """Each distinct key of ``records`` with both of its hashes and its number of rows."""
    return records.groupBy(*KEY_FIELDS).agg(F.count(F.lit(1)).alias("rows")).select(
        request_key_hash().alias("key_hash"), bulk_key_hash().alias("bulk_hash"), "rows")


def covered_rows(records: DataFrame, name: str) -> DataFrame:
    """Rows of ``records`` per hash, under either hash format."""
    return (counted_keys(records)
            .select(F.explode(F.array("key_hash", "bulk_hash")).alias("key_fields_hash"), "rows")
            .groupBy("key_fields_hash").agg(F.sum("rows").alias(name)))


def trace_claims(registry: DataFrame, saga_log: DataFrame, ledger: DataFrame, waiting: DataFrame) -> DataFrame:
    """Every claimed key with its saga's status and how many ledger rows and waiting items carry it.

    ``waiting`` holds decoded outbox items. A claim that neither covers is
    ``unwritten``: its write never arrived.
    """
    claims = registry.where(F.col("name_of_uniqueness") == REGISTRAR_UNIQUE).select(
        "id", "saga_id", "key_fields_hash")
    sagas = saga_log.groupBy(F.col("id").alias("saga_id")).agg(F.max("status").alias("saga_status"))
    traced = (claims.join(covered_rows(ledger, "ledger_rows"), "key_fields_hash", "left")
              .join(covered_rows(waiting, "outbox_items"), "key_fields_hash", "left")
              .join(sagas, "saga_id", "left").fillna(0, ["ledger_rows", "outbox_items"]))
    return traced.select("id", "saga_id", "saga_status", "ledger_rows", "outbox_items",
                         (F.col("ledger_rows") + F.col("outbox_items") == 0).alias("unwritten"))


def rebuilt_claims(registry: DataFrame, ledger: DataFrame, seed: int = 0) -> DataFrame:
    """One claim per ledger key, all in the request path's hash format.

    Claims that the ledger does not hold stay, unless they are the bulk hash of
    a ledger row: those become that row's hash. ``origin`` tells ``kept``,
    ``rehashed`` and newly ``added`` claims apart, ``ledger_rows`` counts the
    rows behind each. A claim without a hash is left out. The remaining columns
    are the registry's; a kept or rehashed claim carries its own values on.
    """
    claims = (registry.where((F.col("name_of_uniqueness") == REGISTRAR_UNIQUE) & F.col("key_fields_hash").isNotNull())
              .groupBy("key_fields_hash").agg(F.min(F.struct("id", "created_at", "saga_id")).alias("claim")))
    keys = counted_keys(ledger)
    bulk = claims.select(F.col("key_fields_hash").alias("bulk_hash"), F.col("claim").alias("bulk_claim"))
    held = (keys.join(bulk, "bulk_hash", "left").groupBy(F.col("key_hash").alias("key_fields_hash"))
            .agg(F.sum("rows").alias("ledger_rows"), F.min("bulk_claim").alias("bulk_claim")))
    own = claims.join(keys.select(F.col("bulk_hash").alias("key_fields_hash")), "key_fields_hash", "left_anti")
    origin = (F.when(F.col("claim").isNotNull(), "kept").when(F.col("bulk_claim").isNotNull(), "rehashed")
              .otherwise("added"))
    source = F.coalesce("claim", "bulk_claim")
    return held.join(own, "key_fields_hash", "full").select(
        "key_fields_hash", origin.alias("origin"), F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
        F.coalesce(source["id"], draws.uuid4(seed, "registry", "claim", "key_fields_hash")).alias("id"),
        F.lit(REGISTRAR_UNIQUE).alias("name_of_uniqueness"),
        source["created_at"].alias("created_at"), source["saga_id"].alias("saga_id"))


def rebuilt_registry(registry: DataFrame, claims: DataFrame) -> DataFrame:
    """The registry with ``claims`` in place of its own; rows with other names of uniqueness stay as they are."""
    fields = KEY_REGISTRY_SCHEMA.fieldNames()
    others = registry.where(~F.col("name_of_uniqueness").eqNullSafe(REGISTRAR_UNIQUE))
    return others.select(*fields).unionByName(claims.select(*fields))
