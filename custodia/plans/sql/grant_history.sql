WITH f AS (
  SELECT principal, layer,
         min(granted_at) FILTER (WHERE role = 'READER') AS r,
         min(granted_at) FILTER (WHERE role = 'WRITER') AS w
  FROM access_grants WHERE role IN ('READER', 'WRITER') GROUP BY principal, layer
)
SELECT principal, layer, 'read' AS access, r AS desde, w AS hasta FROM f WHERE r IS NOT NULL AND (w IS NULL OR r < w)
UNION ALL
SELECT principal, layer, 'write', w, CAST(NULL AS TIMESTAMPTZ) FROM f WHERE w IS NOT NULL
