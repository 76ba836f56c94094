SELECT principal, layer, role, min(granted_at) AS first_granted_at
FROM access_grants GROUP BY principal, layer, role
