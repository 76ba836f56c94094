WITH e AS (SELECT principal, layer, role, count(*) AS veces FROM access_grants GROUP BY principal, layer, role),
f AS (
  SELECT e.*,
         EXISTS (SELECT 1 FROM principals p WHERE p.principal = e.principal) AS kp,
         EXISTS (SELECT 1 FROM warehouse_objects o WHERE o.layer = e.layer) AS kl
  FROM e
)
SELECT principal, layer, role,
       CASE WHEN NOT kp AND NOT kl THEN 'both' WHEN NOT kp THEN 'unknown_principal' ELSE 'unknown_layer' END AS problema,
       veces
FROM f WHERE NOT kp OR NOT kl
