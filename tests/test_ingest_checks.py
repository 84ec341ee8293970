"""Ingest decisions match plain sequential models of the same rules."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from ledgerforge.sources.tables import read_table
from ledgerforge.streaming import guarded


def key_text(r) -> str:
    def part(v):
        return "null" if v is None else str(v)
    return (f"registrar_id:{part(r['registrar_id'])}|registrar_type_id:{part(r['registrar_type_id'])}"
            f"|row:{part(r['row'])}")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def load(spark, folder):
    requests = read_table(spark, folder, "write_requests")
    registry = read_table(spark, folder, "key_registry")
    reqs = sorted((r.asDict() for r in requests.collect()), key=lambda r: r["request_id"])
    registered = {r["key_fields_hash"] for r in registry.collect()
                  if r["name_of_uniqueness"] == "registrar_unique" and r["key_fields_hash"] is not None}
    return requests, registry, reqs, registered


def sequential_ingest(reqs, registered):
    claimed = set(registered)
    out = {}
    for r in reqs:
        h = sha(key_text(r))
        if h in claimed:
            out[r["request_id"]] = ("duplicate_key", h)
        elif r["amount"] is not None and r["amount"] < 0:
            out[r["request_id"]] = ("negative_amount", h)
        else:
            claimed.add(h)
            out[r["request_id"]] = ("accepted", h)
    return out


def sequential_atomic(reqs, registered, b):
    claimed = set(registered)
    out, stopped = [], False
    for n in range(0, len(reqs), b):
        batch = reqs[n:n + b]
        hashes = [sha(key_text(r)) for r in batch]
        row = (n // b, batch[0]["request_id"], batch[-1]["request_id"], len(batch))
        if stopped:
            out.append((*row, "not_run"))
            continue
        bad = (any(r["amount"] is not None and r["amount"] < 0 for r in batch)
               or any(h in claimed for h in hashes) or len(set(hashes)) < len(hashes))
        if bad:
            out.append((*row, "rejected"))
            stopped = True
        else:
            claimed.update(hashes)
            out.append((*row, "committed"))
    return out


def sequential_mixed(reqs, registered, b):
    claimed = set(registered)
    out = {}
    for n in range(0, len(reqs), b):
        batch = reqs[n:n + b]
        hashes = [sha(key_text(r)) for r in batch]
        if any(h in claimed for h in hashes) or len(set(hashes)) < len(hashes):
            for r in batch:
                out[r["request_id"]] = (n // b, "batch_rejected")
            continue
        for r, h in zip(batch, hashes):
            if r["amount"] is not None and r["amount"] < 0:
                out[r["request_id"]] = (n // b, "negative_amount")
            else:
                claimed.add(h)
                out[r["request_id"]] = (n // b, "accepted")
    return out


def written_tables(spark, target):
    def read(kind):
        return spark.read.parquet(f"{target}/{kind}").collect()
    return read("bonus_registry"), read("key_registry"), read("amount_checks"), read("rejected")


def test_mixed_load_writes_accepted_requests_only(spark, odd_dir, scratch):
    requests, registry, reqs, registered = load(spark, odd_dir)
    want = sequential_mixed(reqs, registered, 10)
    got = guarded.mixed_load(spark, requests, registry, scratch, 10).collect()
    assert {r["request_id"]: (r["batch_no"], r["status"]) for r in got} == want
    ledger, keys, amounts, rejected = written_tables(spark, scratch)
    accepted = [r for r in reqs if want[r["request_id"]][1] == "accepted"]
    assert sorted(k["key_fields_hash"] for k in keys) == sorted(sha(key_text(r)) for r in accepted)
    assert len(ledger) == len(amounts) == len(accepted)
    assert {r["request_id"]: r["reason"] for r in rejected} == {
        i: status for i, (_, status) in want.items() if status != "accepted"}
    again = guarded.mixed_load(spark, requests, registry, scratch, 10)
    assert not {r["request_id"] for r in again.where("status = 'accepted'").collect()} & {
        r["request_id"] for r in accepted}


def test_atomic_load_writes_committed_batches_only(spark, sf_medium, scratch):
    requests, registry, reqs, _ = load(spark, sf_medium)
    clean = requests.where(F.col("amount") >= 0)
    kept = [r for r in reqs if r["amount"] is not None and r["amount"] >= 0]
    want = sequential_atomic(kept, set(), 20)
    got = guarded.atomic_load(spark, clean, registry.limit(0), scratch, 20)
    assert sorted(tuple(r) for r in got.collect()) == want
    committed = kept[:20 * sum(1 for w in want if w[-1] == "committed")]
    ledger, keys, amounts, rejected = written_tables(spark, scratch)
    assert committed and sorted(k["key_fields_hash"] for k in keys) == sorted(sha(key_text(r)) for r in committed)
    assert len(ledger) == len(amounts) == len(committed) and len(rejected) == len(kept) - len(committed)
