WITH g AS (
  SELECT principal, layer, max(CASE role WHEN 'WRITER' THEN 2 WHEN 'READER' THEN 1 END) AS rk
  FROM access_grants WHERE role IN ('READER', 'WRITER') GROUP BY principal, layer
)
SELECT DISTINCT o.layer, o.object, g.principal, CASE WHEN g.rk = 2 THEN 'write' ELSE 'read' END AS access
FROM warehouse_objects o
JOIN g ON g.layer = o.layer
JOIN principals p ON p.principal = g.principal AND p.can_query
