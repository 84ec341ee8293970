"""Reference SQL (DuckDB dialect) for the ingest checks in ``ingest_reports``."""

from __future__ import annotations

_KEY_HASH = ("sha256('registrar_id:' || coalesce(registrar_id, 'null') || '|registrar_type_id:' "
             "|| coalesce(registrar_type_id, 'null') || '|row:' || coalesce(CAST(\"row\" AS VARCHAR), 'null'))")

_REGISTERED = """reg AS (SELECT DISTINCT key_fields_hash AS key_hash, true AS registered FROM key_registry
             WHERE name_of_uniqueness = 'registrar_unique' AND key_fields_hash IS NOT NULL)"""

REQUEST_KEY_HASHES_SQL = f"SELECT request_id, {_KEY_HASH} AS key_hash FROM write_requests"

LEDGER_BULK_KEY_HASHES_SQL = """
SELECT id, md5(coalesce(registrar_type_id, '') || '|' || coalesce(registrar_id, '') || '|'
               || coalesce(CAST("row" AS VARCHAR), '')) AS key_hash
FROM bonus_registry
"""

GUARDED_INGEST_SQL = f"""
WITH k AS (SELECT *, {_KEY_HASH} AS key_hash FROM write_requests),
{_REGISTERED},
f AS (SELECT key_hash, min(request_id) AS first_ok FROM k WHERE amount IS NULL OR amount >= 0 GROUP BY 1)
SELECT k.request_id,
       CASE WHEN reg.registered THEN 'duplicate_key'
            WHEN f.first_ok IS NULL OR k.request_id < f.first_ok THEN 'negative_amount'
            WHEN k.request_id = f.first_ok THEN 'accepted'
            ELSE 'duplicate_key' END AS status,
       k.key_hash
FROM k LEFT JOIN reg USING (key_hash) LEFT JOIN f USING (key_hash)
"""

ATOMIC_BATCHES_SQL = f"""
WITH k AS (SELECT *, {_KEY_HASH} AS key_hash,
                  (row_number() OVER (ORDER BY request_id) - 1) // 10000 AS batch_no FROM write_requests),
{_REGISTERED},
fk AS (SELECT key_hash, min(batch_no) AS first_batch FROM k GROUP BY 1),
kb AS (SELECT key_hash, batch_no, count(*) AS in_batch FROM k GROUP BY 1, 2),
b AS (SELECT k.batch_no, min(request_id) AS first_request_id, max(request_id) AS last_request_id,
             count(*) AS requests,
             bool_or(coalesce(amount < 0, false) OR coalesce(reg.registered, false)
                     OR fk.first_batch < k.batch_no OR kb.in_batch > 1) AS bad
      FROM k LEFT JOIN reg USING (key_hash) JOIN fk USING (key_hash) JOIN kb USING (key_hash, batch_no)
      GROUP BY k.batch_no),
fb AS (SELECT min(batch_no) AS first_bad FROM b WHERE bad)
SELECT CAST(batch_no AS BIGINT) AS batch_no, first_request_id, last_request_id, requests,
       CASE WHEN fb.first_bad IS NULL OR batch_no < fb.first_bad THEN 'committed'
            WHEN batch_no = fb.first_bad THEN 'rejected' ELSE 'not_run' END AS status
FROM b, fb
"""

CHECK_UNIQUE_SQL = f"""
WITH k AS (SELECT request_id, {_KEY_HASH} AS key_hash FROM write_requests),
{_REGISTERED},
f AS (SELECT key_hash, min(request_id) AS first_id FROM k GROUP BY 1)
SELECT k.request_id, k.key_hash, coalesce(reg.registered, false) AS registered,
       (NOT coalesce(reg.registered, false)) AND k.request_id = f.first_id AS first_claim
FROM k LEFT JOIN reg USING (key_hash) LEFT JOIN f USING (key_hash)
"""

CHECK_NON_NEGATIVE_SQL = """
SELECT request_id, amount, CASE WHEN amount < 0 THEN 'negative_amount' END AS reason FROM write_requests
"""

CHECK_NOT_NULL_SQL = """
SELECT id, "column" FROM (
  SELECT id, unnest(list_filter([
    CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN bs_profile_id IS NULL THEN 'bs_profile_id' END,
    CASE WHEN accounted_for_bs_profile_id IS NULL THEN 'accounted_for_bs_profile_id' END,
    CASE WHEN bonus_type_id IS NULL THEN 'bonus_type_id' END,
    CASE WHEN action_source_id IS NULL THEN 'action_source_id' END,
    CASE WHEN doc_to_track_type_id IS NULL THEN 'doc_to_track_type_id' END,
    CASE WHEN doc_to_track_id IS NULL THEN 'doc_to_track_id' END,
    CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN created_at IS NULL THEN 'created_at' END,
    CASE WHEN ingested_at IS NULL THEN 'ingested_at' END], lambda x: x IS NOT NULL)) AS "column"
  FROM bonus_registry)
"""

SAGA_OUTCOMES_SQL = """
SELECT s.id AS saga_id, s.status, s.created_at, s.updated_at,
       coalesce(k.n, 0) AS keys, coalesce(a.n, 0) AS amounts
FROM saga_log s
LEFT JOIN (SELECT saga_id, count(*) AS n FROM key_registry WHERE saga_id IS NOT NULL GROUP BY 1) k
  ON k.saga_id = s.id
LEFT JOIN (SELECT saga_id, count(*) AS n FROM amount_checks WHERE saga_id IS NOT NULL GROUP BY 1) a
  ON a.saga_id = s.id
"""

ROLLBACK_REMOVED_SQL = """
WITH rb AS (SELECT DISTINCT id AS saga_id FROM saga_log WHERE status = 'rolled_back')
SELECT 'key_registry' AS source, id, saga_id FROM key_registry WHERE saga_id IN (SELECT saga_id FROM rb)
UNION ALL
SELECT 'amount_checks', id, saga_id FROM amount_checks WHERE saga_id IN (SELECT saga_id FROM rb)
"""

REGISTRY_FINDINGS_SQL = f"""
WITH {_REGISTERED}
SELECT 'foreign_hash' AS kind, id AS ref FROM key_registry
 WHERE NOT coalesce(regexp_full_match(key_fields_hash, '[0-9a-f]{{64}}'), false)
UNION ALL
SELECT 'orphan_claim', id FROM key_registry
 WHERE saga_id IS NULL OR saga_id NOT IN (SELECT id FROM saga_log WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'unclaimed_key', h FROM (SELECT {_KEY_HASH} AS h FROM bonus_registry)
 WHERE h NOT IN (SELECT key_hash FROM reg)
"""

DELIVERY_CONSISTENCY_SQL = f"""
WITH acc AS ({GUARDED_INGEST_SQL}),
r AS (SELECT w.* FROM write_requests w JOIN acc USING (request_id) WHERE acc.status = 'accepted'),
l AS (SELECT registrar_type_id, registrar_id, "row", min(ingested_at) AS first_ingested
      FROM bonus_registry GROUP BY ALL),
m AS (SELECT r.request_id, r.received_at, l.first_ingested FROM r LEFT JOIN l
        ON r.registrar_type_id IS NOT DISTINCT FROM l.registrar_type_id
       AND r.registrar_id IS NOT DISTINCT FROM l.registrar_id AND r."row" IS NOT DISTINCT FROM l."row")
SELECT count(*) AS total, count(first_ingested) AS found, count(*) - count(first_ingested) AS not_found,
       CASE WHEN count(*) > 0 THEN count(first_ingested) / count(*) END AS success_rate,
       avg(date_diff('microsecond', received_at, first_ingested) / 1e6) AS avg_read_delay_s
FROM m
"""

_BULK_HASH = ("md5(coalesce(registrar_type_id, '') || '|' || coalesce(registrar_id, '') || '|' "
              "|| coalesce(CAST(\"row\" AS VARCHAR), ''))")

CLAIM_TRACE_SQL = f"""
WITH items AS (
  SELECT json_extract_string(payload, '$.values.registrar_type_id') AS registrar_type_id,
         json_extract_string(payload, '$.values.registrar_id') AS registrar_id,
         TRY_CAST(json_extract_string(payload, '$.values.row') AS INTEGER) AS "row"
  FROM outbox
  WHERE operation_type = 'INSERT' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.values') = 'OBJECT'),
l AS (SELECT unnest([{_KEY_HASH}, {_BULK_HASH}]) AS h FROM bonus_registry),
o AS (SELECT unnest([{_KEY_HASH}, {_BULK_HASH}]) AS h FROM items),
lc AS (SELECT h, count(*) AS n FROM l GROUP BY 1),
oc AS (SELECT h, count(*) AS n FROM o GROUP BY 1),
s AS (SELECT id, max(status) AS status FROM saga_log GROUP BY 1)
SELECT k.id, k.saga_id, s.status AS saga_status, coalesce(lc.n, 0) AS ledger_rows,
       coalesce(oc.n, 0) AS outbox_items, lc.n IS NULL AND oc.n IS NULL AS unwritten
FROM key_registry k LEFT JOIN lc ON lc.h = k.key_fields_hash LEFT JOIN oc ON oc.h = k.key_fields_hash
LEFT JOIN s ON s.id = k.saga_id
WHERE k.name_of_uniqueness = 'registrar_unique'
"""

REGISTRY_REBUILD_SQL = f"""
WITH l AS (SELECT {_KEY_HASH} AS h, {_BULK_HASH} AS b FROM bonus_registry),
c AS (SELECT DISTINCT key_fields_hash AS h FROM key_registry
      WHERE name_of_uniqueness = 'registrar_unique' AND key_fields_hash IS NOT NULL),
hashes AS (SELECT h FROM l UNION SELECT h FROM c WHERE h NOT IN (SELECT b FROM l)),
n AS (SELECT h, count(*) AS n, bool_or(b IN (SELECT h FROM c)) AS bulk FROM l GROUP BY 1)
SELECT hashes.h AS key_fields_hash,
       CASE WHEN hashes.h IN (SELECT h FROM c) THEN 'kept' WHEN n.bulk THEN 'rehashed' ELSE 'added' END AS origin,
       coalesce(n.n, 0) AS ledger_rows
FROM hashes LEFT JOIN n ON n.h = hashes.h
"""
