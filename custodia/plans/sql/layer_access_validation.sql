WITH d AS (
  SELECT r.request_id, r.principal, r.layer, r.object, r.expected,
         CASE WHEN EXISTS (SELECT 1 FROM warehouse_objects o WHERE o.layer = r.layer AND o.object = r.object)
               AND EXISTS (SELECT 1 FROM principals p WHERE p.principal = r.principal AND p.can_query)
               AND EXISTS (SELECT 1 FROM access_grants g WHERE g.principal = r.principal AND g.layer = r.layer
                           AND g.role IN ('READER', 'WRITER'))
              THEN 'allowed' ELSE 'denied' END AS outcome
  FROM access_requests r
)
SELECT request_id, principal, layer, object, outcome, expected,
       CASE WHEN expected IS NULL THEN NULL ELSE outcome = expected END AS matches
FROM d
