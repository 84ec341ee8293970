"""Reference SQL (DuckDB dialect) for the outbox reports in ``outbox``."""

from __future__ import annotations

REPLAY_REPORT_SQL = """
WITH d AS (
  SELECT id AS outbox_id, payload, json_extract_string(payload, '$.values.id') AS ledger_id
  FROM outbox
  WHERE operation_type = 'INSERT' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.values') = 'OBJECT'),
g AS (SELECT ledger_id, min(outbox_id) AS first_outbox_id FROM d
      WHERE ledger_id IS NOT NULL AND ledger_id <> '' GROUP BY 1)
SELECT d.outbox_id, d.ledger_id, g.first_outbox_id, d.payload = f.payload AS same_payload
FROM d JOIN g ON d.ledger_id = g.ledger_id JOIN d f ON f.outbox_id = g.first_outbox_id
WHERE d.outbox_id <> g.first_outbox_id
"""
