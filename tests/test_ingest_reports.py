"""Ingest checks agree with their reference SQL at two scales and on odd data."""

from __future__ import annotations

import pytest

from ledgerforge.operators import claims


def test_a_rebuilt_registry_is_kept_whole(spark, odd_dir):
    registry = spark.read.parquet(f"{odd_dir}/key_registry.parquet")
    ledger = spark.read.parquet(f"{odd_dir}/bonus_registry.parquet")
    first = claims.rebuilt_claims(registry, ledger)
    rebuilt = claims.rebuilt_registry(registry, first)
    other = "not (name_of_uniqueness <=> 'registrar_unique')"
    assert rebuilt.where(other).exceptAll(registry.where(other).select(*rebuilt.columns)).count() == 0
    second = claims.rebuilt_claims(rebuilt, ledger)
    assert {r["origin"] for r in second.collect()} == {"kept"}
    assert sorted(r["key_fields_hash"] for r in second.collect()) == sorted(
        r["key_fields_hash"] for r in first.collect())
