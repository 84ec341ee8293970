"""Plan shape: generation never shuffles, nothing evaluates Python per row, point reads prune."""

from __future__ import annotations

import pytest

from ledgerforge.functions.generators import generate
from ledgerforge.plans import generation_jobs as G
from ledgerforge.plans import ledger_reports as R
from ledgerforge.plans import specs
from ledgerforge.streaming import outbox
from ledgerforge.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_generation_has_no_shuffle(spark):
    for spec in (specs.ledger_bulk_spec(), specs.simple_spec(), specs.ledger_realistic_spec()):
        plan = plan_of(generate(spark, spec, 1000, 1))
        assert "Exchange" not in plan, plan
        assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [
    R.profile_active_report, R.global_page_report, R.by_registrar_type_report, R.latency_summary_report,
    R.delivery_lag_percentiles_report,
    G.template_job, G.mutate_job, G.swap_job, G.complete_records_job,
])
def test_no_python_per_row(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_payload_decode_stays_in_jvm(spark, sf_small):
    plan = plan_of(outbox.payload_decode(read_table(spark, sf_small, "outbox")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_profile_read_pushes_filters(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_of(R.profile_active_report(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line or "FileScan" in line]
    assert any("EqualTo(accounted_for_bs_profile_id," in line for line in pushed), plan
    assert any("Not(EqualTo(cancelled,true))" in line or "EqualTo(cancelled,false)" in line for line in pushed)


def test_global_page_is_a_top_k(spark, sf_small):
    plan = plan_of(R.global_page_report(spark, sf_small))
    assert "TakeOrderedAndProject" in plan and "Exchange rangepartitioning" not in plan
