"""Generators: determinism across partitioning and batching, domains, NULL rates, test specs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerforge.functions.generators import (
    Boolean, Choice, ColumnSpec, Constant, DateTime, RandomFloat, RandomInt, RandomString, Sequence,
    TableSpec, Uuid, generate,
)
from ledgerforge.plans import scenarios as S
from ledgerforge.plans import specs

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_sample_spec_counts_and_ids(spark):
    for rows in (5, 10, 25):
        out = generate(spark, specs.sample_spec(), rows, seed=1).collect()
        assert sorted(r["id"] for r in out) == list(range(1, rows + 1))
        for r in out:
            assert re.fullmatch(r"[0-9a-f]{10}", r["name"])
            assert 0 <= r["value"] <= 1000 and round(r["value"], 2) == r["value"]
            assert r["category"] in ("A", "B", "C") and r["active"] is True


def test_output_does_not_depend_on_partitioning(spark):
    spec = specs.ledger_bulk_spec()
    a = generate(spark, spec, 3000, seed=5, num_partitions=1)
    b = generate(spark, spec, 3000, seed=5, num_partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batched_equals_unbatched(spark, scratch):
    spec = specs.sample_spec()
    report = S.generate_batched(spark, spec, 103, 10, 3, f"{scratch}/t").collect()
    assert [(r["first_row"], r["last_row"]) for r in report][0] == (1, 10)
    assert report[-1]["last_row"] == 103 and report[-1]["rows"] == 3 and len(report) == 11
    written = spark.read.parquet(f"{scratch}/t")
    whole = generate(spark, spec, 103, seed=3)
    assert written.exceptAll(whole).count() == 0 and whole.exceptAll(written).count() == 0
    assert S.batch_bounds(10, 0) == [(1, 1, 10)] and S.batch_bounds(10, 10) == [(1, 1, 10)]


def test_bigint_sequence_past_int_range(spark):
    spec = TableSpec("t", (ColumnSpec("id", "bigint", Sequence(2147483648)),
                           ColumnSpec("name", "string", Constant("test"))))
    ids = sorted(r["id"] for r in generate(spark, spec, 5).collect())
    assert ids == [2147483648 + i for i in range(5)]


def test_sequence_start_and_step(spark):
    spec = TableSpec("t", (ColumnSpec("id", "bigint", Sequence(100, 10)),))
    assert sorted(r["id"] for r in generate(spark, spec, 3).collect()) == [100, 110, 120]


def test_null_probability_edges(spark):
    spec = TableSpec("t", (
        ColumnSpec("id", "int", Sequence()),
        ColumnSpec("maybe", "string", RandomString(5), True, 0.5),
        ColumnSpec("always", "string", RandomString(5), True, 1.0),
        ColumnSpec("never", "string", RandomString(5), True, 0.0),
        ColumnSpec("not_nullable", "string", RandomString(5), False, 0.9),
    ))
    rows = generate(spark, spec, 100, seed=2).collect()
    nulls = sum(r["maybe"] is None for r in rows)
    assert 20 <= nulls <= 80
    assert all(r["always"] is None for r in rows)
    assert all(r["never"] is not None for r in rows)
    assert all(r["not_nullable"] is not None for r in rows)


def test_domains(spark):
    spec = TableSpec("t", (
        ColumnSpec("i", "int", RandomInt(-3, 3)),
        ColumnSpec("f", "double", RandomFloat(1.5, 2.5, 1)),
        ColumnSpec("c", "string", Choice(("x", "y"))),
        ColumnSpec("one", "string", Choice(("only",))),
        ColumnSpec("b", "boolean", Boolean()),
        ColumnSpec("ts", "timestamp_ntz", DateTime("2020-01-01 00:00:00", "2020-01-02 00:00:00")),
        ColumnSpec("d", "date", DateTime("2020-01-01", "2020-03-01")),
        ColumnSpec("u", "string", Uuid()),
        ColumnSpec("s", "string", RandomString(5, 15, specs.ALPHANUMERIC)),
        ColumnSpec("h", "string", RandomString(40)),
    ))
    rows = generate(spark, spec, 2000, seed=9).collect()
    assert {r["i"] for r in rows} == set(range(-3, 4))
    assert all(1.5 <= r["f"] <= 2.5 for r in rows)
    assert {r["c"] for r in rows} == {"x", "y"} and {r["one"] for r in rows} == {"only"}
    assert 800 < sum(r["b"] for r in rows) < 1200
    assert all(r["ts"].year == 2020 and r["ts"].microsecond == 0 and r["ts"].day == 1 for r in rows)
    assert all(UUID4.match(r["u"]) for r in rows) and len({r["u"] for r in rows}) == 2000
    assert all(5 <= len(r["s"]) <= 15 and r["s"].isalnum() for r in rows)
    assert all(re.fullmatch(r"[0-9a-f]{40}", r["h"]) for r in rows)


def test_inverted_or_empty_ranges_are_rejected(spark):
    with pytest.raises(ValueError):
        generate(spark, TableSpec("t", (ColumnSpec("c", "string", Choice(())),)), 1)
    with pytest.raises(ValueError):
        generate(spark, TableSpec("t", (ColumnSpec("d", "timestamp_ntz",
                                                   DateTime("2025-12-31", "2020-01-01")),)), 1)


def test_ledger_bulk_null_rates_and_domains(spark):
    spec = specs.ledger_bulk_spec()
    df = generate(spark, spec, 100000, seed=11).cache()
    rates = df.select([F.avg(F.col(c.name).isNull().cast("double")).alias(c.name) for c in spec.columns]).first()
    for c in spec.columns:
        assert abs(rates[c.name] - c.null_probability) <= 0.01, c.name
    stats = df.agg(F.min("amount"), F.max("amount"), F.countDistinct("id"), F.min("row"), F.max("row"),
                   F.max("created_at"), F.min("created_at")).first()
    assert stats[0] >= -1000 and stats[1] <= 10000 and stats[2] == 100000
    assert stats[3] == 1 and stats[4] == 10
    assert set(r[0] for r in df.select("registrar_type_id").distinct().collect()) - {None} == set(
        specs.DOCUMENT_TYPES)
    df.unpersist()


def test_resume_sequence_continues_after_max(spark):
    spec = specs.sample_spec()
    first = generate(spark, spec, 5, seed=4)
    more = S.resume_sequence(spark, spec, first, 5, seed=4)
    assert sorted(r["id"] for r in more.collect()) == [6, 7, 8, 9, 10]
    assert first.unionByName(more).select("id").distinct().count() == 10
    empty = S.resume_sequence(spark, spec, first.limit(0), 3, seed=4)
    assert sorted(r["id"] for r in empty.collect()) == [1, 2, 3]


def test_choice_lookup_from_dictionary(spark, sf_medium):
    names = spark.read.parquet(f"{sf_medium}/name_dictionary.parquet")
    slice_ = [r["name"] for r in names.where("kind = 'first' AND lang = 'ru'").collect()]
    picks = S.choose_names(spark, names, 100000, 3, "first", "ru").collect()
    assert len(picks) == 100000 and all(p["name"] in slice_ for p in picks)
    counts = {}
    for p in picks:
        counts[p["name"]] = counts.get(p["name"], 0) + 1
    expected = {v: slice_.count(v) / len(slice_) * 100000 for v in set(slice_)}
    for v, want in expected.items():
        assert abs(counts.get(v, 0) - want) <= 0.2 * want


def test_key_reuse_laws(spark):
    requests = spark.range(1, 100001).withColumnRenamed("id", "request_id")
    rows = sorted(S.key_reuse(requests, seed=8).collect(), key=lambda r: r["request_id"])
    seen = set()
    minted = [r for r in rows if r["minted"]]
    assert rows[0]["minted"]
    assert len({r["profile_id"] for r in minted}) == len(minted)
    assert abs(len(minted) / len(rows) - 0.9) <= 0.01
    for r in rows:
        if not r["minted"]:
            assert r["profile_id"] in seen
        seen.add(r["profile_id"])


def test_key_reuse_with_pool(spark):
    requests = spark.range(1, 2001).withColumnRenamed("id", "request_id")
    pool = spark.createDataFrame([(f"pool-{i}",) for i in range(50)], "profile_id string")
    rows = S.key_reuse(requests, seed=8, pool=pool).collect()
    pool_ids = {f"pool-{i}" for i in range(50)}
    minted = {r["profile_id"] for r in rows if r["minted"]}
    assert all(r["profile_id"] in minted | pool_ids for r in rows)
