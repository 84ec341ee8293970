"""Reference SQL (DuckDB dialect) for the ledger reports, used as test oracles.

Each constant states what the report of the same name in ``ledger_reports``
returns, over views named after the tables. Parameters are discovered the
same way: the busiest qualifying value, ties broken by value.
"""

from __future__ import annotations

from ledgerforge.sources.schemas import LEDGER_FIELDS

_REST = ", ".join(f'"{c}" ASC NULLS LAST' for c in LEDGER_FIELDS)
_NEWEST = f'"date" DESC NULLS LAST, id ASC NULLS LAST, {_REST}'
_COLS = ", ".join(f'b."{c}"' for c in LEDGER_FIELDS)
AS_OF = "DATE '2025-01-01'"

DOCUMENT_DEBITS_SQL = f"""
WITH t AS (
  SELECT doc_to_track_id, doc_to_track_type_id, accounted_for_bs_profile_id, bonus_type_id
  FROM bonus_registry
  WHERE amount < 0 AND cancelled = false AND (date_of_expire IS NULL OR date_of_expire >= {AS_OF})
    AND doc_to_track_id IS NOT NULL AND doc_to_track_type_id IS NOT NULL
    AND accounted_for_bs_profile_id IS NOT NULL AND bonus_type_id IS NOT NULL
  GROUP BY ALL ORDER BY count(*) DESC, 1, 2, 3, 4 LIMIT 1)
SELECT b.amount FROM bonus_registry b JOIN t
  ON b.doc_to_track_id = t.doc_to_track_id AND b.doc_to_track_type_id = t.doc_to_track_type_id
 AND b.accounted_for_bs_profile_id = t.accounted_for_bs_profile_id AND b.bonus_type_id = t.bonus_type_id
WHERE b.amount < 0 AND b.cancelled = false AND (b.date_of_expire IS NULL OR b.date_of_expire >= {AS_OF})
"""

PROFILE_PAGE_SQL = f"""
WITH p AS (SELECT accounted_for_bs_profile_id AS v FROM bonus_registry
           WHERE accounted_for_bs_profile_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
r AS (SELECT {_COLS}, row_number() OVER (ORDER BY {_NEWEST}) AS position
      FROM bonus_registry b JOIN p ON b.accounted_for_bs_profile_id = p.v)
SELECT * FROM r WHERE position > 10 AND position <= 60
"""

PROFILE_ACTIVE_SQL = f"""
WITH p AS (SELECT accounted_for_bs_profile_id AS v FROM bonus_registry
           WHERE accounted_for_bs_profile_id IS NOT NULL AND cancelled = false
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT {_COLS} FROM bonus_registry b JOIN p ON b.accounted_for_bs_profile_id = p.v WHERE b.cancelled = false
"""

OWNER_ACTIVE_SQL = f"""
WITH p AS (SELECT bs_profile_id AS v FROM bonus_registry
           WHERE bs_profile_id IS NOT NULL AND cancelled = false
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT {_COLS} FROM bonus_registry b JOIN p ON b.bs_profile_id = p.v WHERE b.cancelled = false
"""

PROFILE_BONUS_TYPE_SQL = f"""
WITH p AS (SELECT accounted_for_bs_profile_id AS v, bonus_type_id AS t FROM bonus_registry
           WHERE accounted_for_bs_profile_id IS NOT NULL AND bonus_type_id IS NOT NULL AND cancelled = false
           GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT {_COLS} FROM bonus_registry b JOIN p ON b.accounted_for_bs_profile_id = p.v AND b.bonus_type_id = p.t
WHERE b.cancelled = false
"""

PROFILE_UNEXPIRED_SQL = f"""
WITH p AS (SELECT accounted_for_bs_profile_id AS v FROM bonus_registry
           WHERE accounted_for_bs_profile_id IS NOT NULL AND date_of_expire >= {AS_OF}
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT {_COLS} FROM bonus_registry b JOIN p ON b.accounted_for_bs_profile_id = p.v
WHERE b.date_of_expire >= {AS_OF}
"""

QUOTA_COUNTS_SQL = """
WITH p AS (SELECT registrar_type_id AS v FROM bonus_registry
           WHERE registrar_type_id IS NOT NULL AND cancelled = false AND "row" = 1 AND bs_quota_id IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT b.bs_quota_id, count(*) AS _count_bs_quota_id
FROM bonus_registry b JOIN p ON b.registrar_type_id = p.v
WHERE b.cancelled = false AND b."row" = 1 AND b.bs_quota_id IS NOT NULL
GROUP BY b.bs_quota_id
"""

BY_REGISTRAR_SQL = f"""
WITH p AS (SELECT registrar_type_id AS t, registrar_id AS v FROM bonus_registry
           WHERE registrar_type_id IS NOT NULL AND registrar_id IS NOT NULL
           GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT {_COLS} FROM bonus_registry b JOIN p ON b.registrar_type_id = p.t AND b.registrar_id = p.v
"""

GLOBAL_PAGE_SQL = f"""
WITH r AS (SELECT {_COLS}, row_number() OVER (ORDER BY {_NEWEST}) AS position FROM bonus_registry b)
SELECT * FROM r WHERE position > 20 AND position <= 120
"""

COUNT_SQL = "SELECT count(*) AS count FROM bonus_registry"
SUM_AMOUNT_SQL = "SELECT CAST(sum(amount) AS BIGINT) AS sum_amount FROM bonus_registry"
AVG_AMOUNT_SQL = "SELECT avg(CAST(amount AS DOUBLE)) AS avg_amount FROM bonus_registry"
MIN_AMOUNT_SQL = "SELECT min(amount) AS min_amount FROM bonus_registry"
MAX_AMOUNT_SQL = "SELECT max(amount) AS max_amount FROM bonus_registry"

BY_REGISTRAR_TYPE_SQL = """
WITH g AS (SELECT registrar_type_id, count(*) AS count, CAST(sum(amount) AS BIGINT) AS total_amount
           FROM bonus_registry WHERE registrar_type_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, registrar_type_id) AS INTEGER) AS rank,
       registrar_type_id, count, total_amount
FROM g ORDER BY count DESC, registrar_type_id LIMIT 100
"""

BY_DATE_SQL = """
SELECT CAST("date" AS DATE) AS day, count(*) AS count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM bonus_registry WHERE "date" IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 100
"""

QUEUE_STATUS_SQL = """
SELECT operation_type, count(*) AS items, min(id) AS min_id, max(id) AS max_id,
       min(created_at) AS oldest_created_at, max(created_at) AS newest_created_at
FROM outbox WHERE operation_type IS NOT NULL GROUP BY operation_type
UNION ALL
SELECT NULL, count(*), min(id), max(id), min(created_at), max(created_at) FROM outbox
"""

STORE_STATS_SQL = """
SELECT 'bonus_registry' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS min_id,
       CAST(NULL AS BIGINT) AS max_id, CAST(NULL AS TIMESTAMP) AS oldest_created_at,
       CAST(NULL AS TIMESTAMP) AS newest_created_at FROM bonus_registry
UNION ALL SELECT 'outbox', count(*), min(id), max(id), min(created_at), max(created_at) FROM outbox
UNION ALL SELECT 'key_registry', count(*), NULL, NULL, NULL, NULL FROM key_registry
UNION ALL SELECT 'amount_checks', count(*), NULL, NULL, NULL, NULL FROM amount_checks
"""

LATENCY_SUMMARY_SQL = """
SELECT label, count(duration_ms) AS n, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms,
       avg(duration_ms) AS avg_ms, median(duration_ms) AS median_ms
FROM read_timings GROUP BY label
"""

DELIVERY_LAG_SQL = """
SELECT CAST(floor(floor(date_diff('microsecond', created_at, ingested_at) / 1000000.0) / 5) * 5 AS BIGINT)
         AS bin_start,
       count(*) AS rows
FROM bonus_registry WHERE created_at IS NOT NULL AND ingested_at IS NOT NULL GROUP BY 1
"""

LIST_PAGE_SQL = f"""
WITH r AS (SELECT {_COLS}, row_number() OVER (ORDER BY amount ASC NULLS LAST, id ASC NULLS LAST, {_REST})
                  AS position FROM bonus_registry b)
SELECT * FROM r WHERE position <= 100
"""

TOP_BALANCES_SQL = f"""
WITH r AS (SELECT b.id, b.accounted_for_bs_profile_id, b.amount, b."date",
                  row_number() OVER (ORDER BY amount DESC, id ASC NULLS LAST, {_REST}) AS position
           FROM bonus_registry b WHERE amount IS NOT NULL)
SELECT position, id, accounted_for_bs_profile_id, amount, "date" FROM r WHERE position <= 100
"""

KEYSET_PAGE_SQL = f"""
WITH r AS (SELECT {_COLS}, row_number() OVER (ORDER BY id ASC, {_REST}) AS position
           FROM bonus_registry b WHERE id > '8')
SELECT * FROM r WHERE position <= 100
"""

FILTER_DATE_RANGE_SQL = f"""
SELECT {_COLS} FROM bonus_registry b
WHERE "date" >= TIMESTAMP '2024-03-01 00:00:00' AND "date" <= TIMESTAMP '2024-06-30 00:00:00'
"""

FILTER_AMOUNT_RANGE_SQL = f"""
WITH r AS (SELECT b.id, b.amount,
                  row_number() OVER (ORDER BY amount ASC, id ASC NULLS LAST, {_REST}) AS position
           FROM bonus_registry b WHERE amount BETWEEN 100 AND 500)
SELECT position, id, amount FROM r WHERE position <= 100
"""

FILTER_RECENT_SQL = f"""
WITH r AS (SELECT {_COLS}, row_number() OVER (ORDER BY {_NEWEST}) AS position
           FROM bonus_registry b WHERE "date" >= TIMESTAMP '2025-05-25 00:00:00')
SELECT * FROM r WHERE position <= 100
"""

PROFILE_BONUS_SUMMARY_SQL = f"""
SELECT accounted_for_bs_profile_id AS profile, count(*) AS rows,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS credits,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS debits,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0)
          + coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS net,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0
            AND (date_of_expire IS NULL OR date_of_expire >= {AS_OF})), 0) AS BIGINT) AS valid_credits
FROM bonus_registry WHERE cancelled = false GROUP BY accounted_for_bs_profile_id
"""

OUTBOX_AGES_SQL = """
WITH i AS (SELECT operation_type, date_diff('microsecond', created_at, TIMESTAMP '2026-01-01') / 1e6 AS age
           FROM outbox WHERE created_at <= TIMESTAMP '2026-01-01')
SELECT operation_type, count(*) AS items, min(age) AS min_age_s, avg(age) AS avg_age_s,
       median(age) AS median_age_s, max(age) AS max_age_s
FROM i WHERE operation_type IS NOT NULL GROUP BY 1
UNION ALL
SELECT NULL, count(*), min(age), avg(age), median(age), max(age) FROM i
"""

BALANCE_SQL = """
WITH m AS (
  SELECT accounted_for_bs_profile_id AS profile, CAST(coalesce("date", created_at) AS DATE) AS starts,
         coalesce(amount, 0) AS amount, CASE WHEN amount > 0 THEN date_of_expire END AS ends
  FROM bonus_registry WHERE NOT cancelled),
c AS (SELECT * FROM m WHERE starts <= DATE '2025-12-31' AND (ends IS NULL OR ends >= starts)),
d AS (SELECT profile, starts AS "day" FROM c
      UNION SELECT profile, ends + 1 FROM c WHERE ends < DATE '2025-12-31'
      UNION SELECT profile, DATE '2025-12-31' FROM c)
SELECT d.profile, d."day",
       coalesce(sum(c.amount) FILTER (c.starts = d."day"), 0)::BIGINT AS added,
       coalesce(sum(c.amount) FILTER (c.ends + 1 = d."day"), 0)::BIGINT AS expired,
       coalesce(sum(c.amount) FILTER (c.starts <= d."day" AND (c.ends IS NULL OR c.ends >= d."day")), 0)::BIGINT
         AS balance
FROM d JOIN c ON d.profile IS NOT DISTINCT FROM c.profile
GROUP BY 1, 2
"""
