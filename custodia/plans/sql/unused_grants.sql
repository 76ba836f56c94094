WITH g AS (
  SELECT principal, layer, role, min(granted_at) AS first_granted_at FROM access_grants GROUP BY ALL
)
SELECT * FROM g
WHERE first_granted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND NOT (role IN ('READER', 'WRITER') AND EXISTS (
  SELECT 1 FROM access_requests r
  WHERE r.principal = g.principal AND r.layer = g.layer AND r.requested_at >= g.first_granted_at
    AND r.requested_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND r.requested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND EXISTS (SELECT 1 FROM warehouse_objects o WHERE o.layer = r.layer AND o.object = r.object)
    AND EXISTS (SELECT 1 FROM principals p WHERE p.principal = r.principal AND p.can_query)))
