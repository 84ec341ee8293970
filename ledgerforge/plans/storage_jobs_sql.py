"""Reference SQL (DuckDB dialect) for the storage jobs in ``storage_jobs``.

Layout jobs keep every ledger row; the SQL states the rows and the derived
partition columns they must come back with.
"""

from __future__ import annotations

from ledgerforge.sources.schemas import LEDGER_FIELDS

_MONTH = 'CAST(year("date") * 100 + month("date") AS INTEGER)'

LEDGER_ROWS_SQL = "SELECT * FROM bonus_registry"

LAYOUT_MONTH_SQL = f"SELECT *, {_MONTH} AS month FROM bonus_registry"

LAYOUT_TRUNCATE_SQL = "SELECT *, substr(id, 1, 2) AS prefix FROM bonus_registry"

LAYOUT_COMPOSITE_SQL = f"SELECT *, {_MONTH} AS month, substr(id, 1, 2) AS prefix FROM bonus_registry"

LEDGER_RELAYOUT_SQL = f"""
SELECT *, 'month=' || coalesce(CAST({_MONTH} AS VARCHAR), 'null') AS partition FROM bonus_registry
"""

PRUNED_LOOKUP_SQL = """
WITH p AS (SELECT accounted_for_bs_profile_id AS v FROM bonus_registry
           WHERE accounted_for_bs_profile_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT b.* FROM bonus_registry b JOIN p ON b.accounted_for_bs_profile_id = p.v
"""

JDBC_ROUNDTRIP_SQL = "SELECT id, name, budget FROM departments"

ROLLBACK_SQL = """
WITH rb AS (SELECT DISTINCT id AS saga_id FROM saga_log WHERE status = 'rolled_back')
SELECT 'key_registry' AS source, id, saga_id FROM key_registry WHERE saga_id IN (SELECT saga_id FROM rb)
UNION ALL
SELECT 'amount_checks', id, saga_id FROM amount_checks WHERE saga_id IN (SELECT saga_id FROM rb)
"""

_TIE_BREAK = ", ".join(f'"{c}" ASC NULLS FIRST' for c in LEDGER_FIELDS)

LEDGER_DEDUPE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at ASC NULLS LAST, {_TIE_BREAK}) AS rn,
         count(*) OVER (PARTITION BY id) AS copies
  FROM bonus_registry WHERE id IS NOT NULL)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
UNION ALL
SELECT *, CAST(1 AS BIGINT) AS copies FROM bonus_registry WHERE id IS NULL
"""
