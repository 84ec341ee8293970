"""Reference SQL (DuckDB dialect) for the deterministic jobs in ``generation_jobs``."""

from __future__ import annotations

TEMPLATE_SQL = """
SELECT id, first_name, last_name, lower(first_name || '.' || last_name || '@example.com') AS email,
       score, status, created_at
FROM people
"""

LOOKUP_SQL = """
SELECT e.id, e.first_name, e.last_name, e.department_id, d.name AS department_name, e.salary, e.hire_date
FROM employees e LEFT JOIN departments d ON e.department_id = d.id
"""

UPDATE_WHERE_SQL = """
SELECT * REPLACE (
  CASE WHEN "row" = 1 AND amount < 0 THEN true ELSE cancelled END AS cancelled,
  CASE WHEN "row" = 1 AND amount < 0 THEN TIMESTAMP '2025-12-31 00:00:00' ELSE date_to_cancelled END
    AS date_to_cancelled)
FROM bonus_registry
"""

DELETE_WHERE_SQL = """
WITH p AS (SELECT accounted_for_bs_profile_id AS v FROM bonus_registry
           WHERE accounted_for_bs_profile_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
ids AS (SELECT DISTINCT b.id FROM bonus_registry b JOIN p ON b.accounted_for_bs_profile_id = p.v
        WHERE b.id IS NOT NULL)
SELECT * FROM bonus_registry b WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = b.id)
"""

APPEND_ROWS_SQL = "SELECT * FROM bonus_registry UNION ALL SELECT * FROM bonus_registry"
