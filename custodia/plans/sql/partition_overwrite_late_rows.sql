WITH touched AS (
  SELECT DISTINCT fecha FROM ventas_stage WHERE _cargado_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT s.fecha, count(*) AS filas
FROM ventas_stage s JOIN touched t ON s.fecha IS NOT DISTINCT FROM t.fecha
GROUP BY s.fecha
