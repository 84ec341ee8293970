"""Laws of the ledger generation jobs: completion, alignment, split writes, checked batches."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

from pyspark.sql import functions as F

from ledgerforge.functions.generators import generate
from ledgerforge.operators.sampling import scan_preview
from ledgerforge.plans import generation_jobs as G
from ledgerforge.plans import scenarios as S
from ledgerforge.plans import specs
from ledgerforge.sources.schemas import LEDGER_FIELDS

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_complete_records_keeps_supplied_fields(spark, odd_dir):
    requests = spark.read.parquet(f"{odd_dir}/write_requests.parquet")
    out = G.complete_records_job(spark, odd_dir)
    assert out.columns == ["request_id", *LEDGER_FIELDS]
    got = {r["request_id"]: r for r in out.collect()}
    for r in requests.collect():
        g = got[r["request_id"]]
        for c in ("registrar_type_id", "registrar_id", "row", "amount", "bs_profile_id",
                  "accounted_for_bs_profile_id", "bonus_type_id"):
            assert g[c] == r[c], c
        assert g["created_at"] == r["received_at"] and g["created_at"] <= g["ingested_at"]
        assert UUID4.match(g["id"])
    assert len({g["id"] for g in got.values()}) == len(got)
    again = G.complete_records_job(spark, odd_dir)
    assert same_multiset(again, out)


def test_aligned_generate_takes_staged_fields(spark, sf_medium):
    staged = spark.read.parquet(f"{sf_medium}/write_requests.parquet")
    out = S.aligned_generate(spark, staged, 700, 3).collect()
    by_order = sorted(staged.collect(), key=lambda r: r["request_id"])
    assert sorted(r["n"] for r in out) == list(range(1, 701))
    for r in out:
        s = by_order[r["n"] - 1]
        assert (r["registrar_type_id"], r["registrar_id"], r["row"], r["amount"]) == (
            s["registrar_type_id"], s["registrar_id"], s["row"], s["amount"])
    assert len(S.aligned_generate(spark, staged, 10 ** 6, 3).collect()) == staged.count()


def test_split_write_shared_columns_match(spark, scratch):
    narrow, wide = S.split_write(spark, 2000, 5, "b-7", f"{scratch}/n", f"{scratch}/w")
    n = spark.read.parquet(f"{scratch}/n")
    w = spark.read.parquet(f"{scratch}/w")
    joined = n.join(w, "id")
    assert joined.count() == 2000 == n.count() == w.count()
    for c in ("registrar_type_id", "registrar_id", "row", "amount"):
        assert joined.where(~n[c].eqNullSafe(w[c])).count() == 0
    assert n.where(F.col("batch_id") != "b-7").count() == 0


def bulk_hash(r) -> str:
    parts = ["" if r[c] is None else str(r[c]) for c in ("registrar_type_id", "registrar_id", "row")]
    return hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()


def sequential_checked(rows, batch_size):
    claimed, committed = set(), []
    for start in range(0, len(rows), batch_size):
        batch = rows[start:start + batch_size]
        hashes = [bulk_hash(r) for r in batch]
        if (len(set(hashes)) < len(hashes) or claimed & set(hashes)
                or any(r["amount"] < 0 for r in batch)):
            return committed, start // batch_size
        claimed.update(hashes)
        committed.extend((r["id"], start // batch_size, h) for r, h in zip(batch, hashes))
    return committed, None


def test_checked_generation_matches_sequential(spark):
    for batch_size in (1, 2, 3):
        committed, first_bad = S.checked_generation(spark, 400, batch_size, seed=5, least_amount=-1000)
        everything = generate(spark, specs.ledger_checked_spec(-1000), 400, 5, keep_row_number=True).collect()
        everything.sort(key=lambda r: r["_n"])
        want, want_bad = sequential_checked(everything, batch_size)
        got = sorted((r["id"], r["batch_no"], r["key_hash"]) for r in committed.collect())
        assert got == sorted(want) and first_bad == want_bad


def test_checked_generation_commits_everything_by_default(spark):
    committed, first_bad = S.checked_generation(spark, 500, 60, seed=5)
    assert first_bad is None and committed.count() == 500
    assert committed.where("amount < 0 or row is null or registrar_id is null").count() == 0


def test_first_rejected_batch_sees_repeats_within_and_across_batches(spark):
    def first_bad(rows):
        return S.first_rejected_batch(spark.createDataFrame(rows, "key_hash string, batch_no long, amount int"))
    assert first_bad([("a", 0, 1), ("b", 1, 1), ("c", 2, None)]) is None
    assert first_bad([("a", 0, 1), ("b", 1, 1), ("a", 2, 1), ("b", 3, 1)]) == 2
    assert first_bad([("a", 0, 1), ("b", 1, 1), ("b", 1, 1), ("a", 2, 1)]) == 1
    assert first_bad([("a", 0, 1), ("b", 1, -1), ("a", 2, 1)]) == 1


def test_ledger_bulk_load_equals_unbatched(spark, sf_small):
    loaded = G.ledger_bulk_load_job(spark, sf_small)
    rows = spark.read.parquet(f"{sf_small}/bonus_registry.parquet").count()
    whole = S.ledger_bulk(spark, rows, G.SEED)
    assert same_multiset(loaded, whole.select(*LEDGER_FIELDS))


def test_realistic_rows(spark, sf_medium):
    names = spark.read.parquet(f"{sf_medium}/name_dictionary.parquet")
    out = S.ledger_realistic(spark, names, 3000, 4).collect()
    by_lang = {(r["kind"], r["lang"]): set() for r in names.collect()}
    for r in names.collect():
        by_lang[(r["kind"], r["lang"])].add(r["name"])
    as_of = dt.datetime(2026, 1, 1)
    assert len(out[0]) == 50 and len({r["id"] for r in out}) == 3000
    for r in out:
        assert r["accounted_for_bs_profile_id"] == r["bs_profile_id"]
        assert 100 <= r["amount"] <= 10000
        assert r["first_name"] is None or r["first_name"] in by_lang[("first", "ru")]
        assert r["last_name_latin"] is None or r["last_name_latin"] in by_lang[("last", "en")]
        if r["date"] is not None:
            assert as_of - dt.timedelta(days=30) <= r["date"] < as_of
        if r["date_of_expire"] is not None:
            assert as_of.date() <= r["date_of_expire"] <= (as_of + dt.timedelta(days=365)).date()
        if r["amount_calculation"] is not None:
            calc = json.loads(r["amount_calculation"])
            assert set(calc) == {"method", "value"} and isinstance(calc["value"], int)


def test_dense_ledger_has_no_nulls(spark, sf_medium):
    names = spark.read.parquet(f"{sf_medium}/name_dictionary.parquet")
    out = S.ledger_dense(spark, names, 2000, 4)
    nulls = out.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in out.columns]).first()
    assert all(v == 0 for v in nulls) and out.count() == 2000
    assert dict(out.dtypes)["amount"] == "double"


def test_split_write_maps_columns_and_generates_those_of_one_table(spark):
    own = specs.ColumnSpec("any", "string", specs.Constant("details"))
    narrow, wide = S.split_write(spark, 50, 3, "b1", spec=specs.simple_spec(), narrow_columns={"key": "id", "worth": "value"},
                                 wide_columns={"ref": "id", "value": "value", "state": "status", "note": own})
    assert narrow.columns == ["n", "batch_id", "key", "worth"] and wide.columns == ["ref", "value", "state", "note"]
    joined = narrow.join(wide, narrow.key == wide.ref).collect()
    assert len(joined) == 50 and all(row.worth == row.value and row.note == "details" and row.batch_id == "b1" for row in joined)


def test_preview_and_plain_scenarios_hold_what_they_promise(spark, sf_small):
    simple = G.scenario_simple_job(spark, sf_small).collect()
    assert sorted(row[0] for row in simple) == list(range(1, len(simple) + 1))
    dictionary = {row.name for row in spark.read.parquet(f"{sf_small}/name_dictionary.parquet").where("lang = 'ru'").collect()}
    people = G.scenario_names_job(spark, sf_small).collect()
    assert people and all(row.first_name in dictionary and row.last_name in dictionary for row in people)
    ledger = spark.read.parquet(f"{sf_small}/bonus_registry.parquet")
    assert scan_preview(ledger, 7).count() == 7 and scan_preview(ledger, 7).exceptAll(ledger).count() == 0
