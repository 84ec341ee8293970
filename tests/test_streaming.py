"""Outbox drain, broker ingest and guarded streaming: decoding rules, replays and restarts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from ledgerforge.sources.schemas import LEDGER_FIELDS, LEDGER_REQUIRED_STRINGS
from ledgerforge.streaming import guarded, outbox


def same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def expected_decode(op, payload):
    """A plain model of the decoding rules for one outbox item."""
    if op != "INSERT":
        return False, "unsupported_operation", None
    try:
        doc = json.loads(payload)
    except (TypeError, ValueError):
        return False, "malformed_payload", None
    if not isinstance(doc, dict) or not isinstance(doc.get("values"), dict):
        return False, "malformed_payload", None
    values = doc["values"]
    out = {}
    for name in ("id", "first_name", "amount", "date", "departure_date", "row", "cancelled"):
        v = values.get(name)
        if name in ("id", "first_name"):
            v = None if v in (None, "") else str(v)
            if name in LEDGER_REQUIRED_STRINGS and v is None:
                v = ""
        elif name == "amount":
            v = v or 0
        elif name in ("date", "departure_date") and v is not None:
            ts = dt.datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
            ts = ts.replace(tzinfo=None, microsecond=0)
            v = ts if name == "date" else ts.date()
        out[name] = v
    return True, None, out


@pytest.mark.parametrize("folder_fixture", ["sf_medium", "odd_dir"])
def test_payload_decode_follows_rules(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    items = spark.read.parquet(f"{folder}/outbox.parquet")
    got = {r["outbox_id"]: r for r in outbox.payload_decode(items).collect()}
    for item in items.collect():
        decoded, reason, fields = expected_decode(item["operation_type"], item["payload"])
        row = got[item["id"]]
        assert (row["decoded"], row["reason"]) == (decoded, reason), item["id"]
        if decoded:
            for name, want in fields.items():
                assert row[name] == want, (item["id"], name)


def test_drain_equals_decode_and_replays_add_nothing(spark, sf_medium, scratch):
    folder = sf_medium
    q = outbox.drain_outbox(spark, folder, f"{scratch}/out", f"{scratch}/ck", glob="outbox.parquet")
    q.awaitTermination()
    drained = outbox.drained_rows(spark, f"{scratch}/out")
    items = spark.read.parquet(f"{folder}/outbox.parquet")
    decoded = outbox.payload_decode(items).where("decoded")
    cols = ["outbox_id", *[c for c in LEDGER_FIELDS if c != "ingested_at"]]
    assert same_multiset(drained.select(*cols), decoded.select(*cols))
    rejects = spark.read.parquet(f"{scratch}/out/{outbox.REJECT_DIR}")
    total = drained.count()
    assert rejects.count() + total == items.count()
    # A restart with the same checkpoint finds nothing new.
    outbox.drain_outbox(spark, folder, f"{scratch}/out", f"{scratch}/ck", glob="outbox.parquet").awaitTermination()
    assert outbox.drained_rows(spark, f"{scratch}/out").count() == total
    # Replaying a batch after a crash rewrites only that batch's outputs.
    outbox.drain_batch(items, 0, f"{scratch}/out")
    assert outbox.drained_rows(spark, f"{scratch}/out").count() == total


def test_replay_report_matches_model(spark, odd_dir):
    items = spark.read.parquet(f"{odd_dir}/outbox.parquet").collect()
    first = {}
    want = {}
    for item in sorted(items, key=lambda r: r["id"]):
        decoded, _, fields = expected_decode(item["operation_type"], item["payload"])
        if not decoded or fields["id"] == "":
            continue
        lid = fields["id"]
        if lid in first:
            f_id, f_payload = first[lid]
            want[item["id"]] = (lid, f_id, item["payload"] == f_payload)
        else:
            first[lid] = (item["id"], item["payload"])
    got = {r["outbox_id"]: (r["ledger_id"], r["first_outbox_id"], r["same_payload"])
           for r in outbox.replay_report(spark.read.parquet(f"{odd_dir}/outbox.parquet")).collect()}
    assert got == want


def broker_good(body) -> bool:
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return False
    if not isinstance(doc, dict):
        return False
    for name in ("registrar_type_id", "registrar_id"):
        if not isinstance(doc.get(name), str) or doc[name] == "":
            return False
    for name in ("row", "amount"):
        v = doc.get(name)
        if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
            return False
    return True


def test_stream_refuses_out_of_order_requests(spark, odd_dir, scratch):
    requests = spark.read.parquet(f"{odd_dir}/write_requests.parquet")
    registry = spark.read.parquet(f"{odd_dir}/key_registry.parquet")
    late = requests.where(F.col("request_id") > 50)
    early = requests.where(F.col("request_id") <= 50)
    guarded.process_unit(late, 0, scratch, registry, 1, require_order=True)
    with pytest.raises(ValueError):
        guarded.process_unit(early, 1, scratch, registry, 1, require_order=True)
    guarded.process_unit(late, 0, scratch, registry, 1, require_order=True)


def test_drain_restart_picks_up_only_new_files(spark, sf_medium, scratch):
    items = spark.read.parquet(f"{sf_medium}/outbox.parquet")
    first = items.where(F.col("id") <= 200)
    second = items.where(F.col("id") > 200)
    first.coalesce(1).write.mode("append").parquet(f"{scratch}/src")
    outbox.drain_outbox(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck",
                        max_files_per_trigger=1).awaitTermination()
    after_first = outbox.drained_rows(spark, f"{scratch}/out").count()
    second.coalesce(1).write.mode("append").parquet(f"{scratch}/src")
    outbox.drain_outbox(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck",
                        max_files_per_trigger=1).awaitTermination()
    drained = outbox.drained_rows(spark, f"{scratch}/out")
    decoded = outbox.payload_decode(items).where("decoded")
    cols = ["outbox_id", *[c for c in LEDGER_FIELDS if c != "ingested_at"]]
    assert 0 < after_first < drained.count()
    assert same_multiset(drained.select(*cols), decoded.select(*cols))
    assert outbox.batch_metrics(spark, f"{scratch}/out").count() == 2


@pytest.mark.parametrize("folder_fixture", ["sf_medium", "odd_dir"])
def test_replay_report_matches_sql(spark, request, folder_fixture):
    from ledgerforge.streaming import outbox_sql
    from tests.oracle import assert_matches
    folder = request.getfixturevalue(folder_fixture)
    report = outbox.replay_report(spark.read.parquet(f"{folder}/outbox.parquet"))
    assert_matches(report, folder, outbox_sql.REPLAY_REPORT_SQL)


def test_a_replayed_batch_has_one_row_of_metrics(spark, sf_medium, scratch):
    items = spark.read.parquet(f"{sf_medium}/outbox.parquet").limit(300)
    errors = outbox.payload_decode(items).where("NOT decoded").count()
    for _ in range(2):
        outbox.drain_batch(items, 7, scratch)
    found = outbox.batch_metrics(spark, scratch).collect()
    assert [(row.batch_id, row.rows, row.errors) for row in found] == [(7, 300, errors)]
