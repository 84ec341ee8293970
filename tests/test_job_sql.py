"""Deterministic storage and generation jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from ledgerforge.plans import generation_jobs as G
from ledgerforge.plans import generation_jobs_sql as GS
from ledgerforge.plans import storage_jobs as J
from ledgerforge.plans import storage_jobs_sql as JS
from tests.oracle import assert_matches

CASES = [
    (J.layout_month_job, JS.LAYOUT_MONTH_SQL),
    (J.layout_truncate_job, JS.LAYOUT_TRUNCATE_SQL),
    (J.layout_composite_job, JS.LAYOUT_COMPOSITE_SQL),
    (J.layout_sorted_job, JS.LEDGER_ROWS_SQL),
    (J.compact_table_job, JS.LEDGER_ROWS_SQL),
    (J.ledger_relayout_job, JS.LEDGER_RELAYOUT_SQL),
    (J.pruned_lookup_job, JS.PRUNED_LOOKUP_SQL),
    (J.jdbc_roundtrip_job, JS.JDBC_ROUNDTRIP_SQL),
    (J.rollback_job, JS.ROLLBACK_SQL),
    (G.template_job, GS.TEMPLATE_SQL),
    (G.lookup_job, GS.LOOKUP_SQL),
    (G.update_where_job, GS.UPDATE_WHERE_SQL),
    (G.delete_where_job, GS.DELETE_WHERE_SQL),
    (G.append_rows_job, GS.APPEND_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", [(G.template_job, GS.TEMPLATE_SQL), (G.lookup_job, GS.LOOKUP_SQL),
                                     (G.delete_where_job, GS.DELETE_WHERE_SQL),
                                     (J.ledger_relayout_job, JS.LEDGER_RELAYOUT_SQL)],
                         ids=["template", "lookup", "delete_where", "relayout"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("folder_fixture", ["sf_medium", "odd_dir"])
def test_dedupe_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches(J.ledger_dedupe_job(spark, folder), folder, JS.LEDGER_DEDUPE_SQL)
