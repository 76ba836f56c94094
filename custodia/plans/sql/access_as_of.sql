WITH layers AS (SELECT DISTINCT layer FROM warehouse_objects),
g AS (
  SELECT principal, layer, max(CASE role WHEN 'WRITER' THEN 2 WHEN 'READER' THEN 1 END) AS rk
  FROM access_grants
  WHERE role IN ('READER', 'WRITER') AND granted_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  GROUP BY principal, layer
)
SELECT p.principal, l.layer,
       CASE WHEN p.can_query IS NOT TRUE THEN 'none' WHEN g.rk = 2 THEN 'write' WHEN g.rk = 1 THEN 'read' ELSE 'none' END AS access
FROM principals p CROSS JOIN layers l
LEFT JOIN g ON g.principal = p.principal AND g.layer = l.layer
WHERE p.created_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
