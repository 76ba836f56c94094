WITH r AS (
  SELECT CAST(timezone('UTC', _cargado_at) AS DATE) AS dia_carga, fecha, region, CAST(cantidad AS HUGEINT) * CAST(precio_unitario * 100 AS HUGEINT) * (100 - CAST(descuento_pct AS HUGEINT)) AS x
  FROM ventas_stage WHERE fecha IS NOT NULL
), t AS (
  SELECT dia_carga, fecha, region, CAST(CAST(CASE WHEN x < 0 THEN -((-x + 50) // 100) ELSE (x + 50) // 100 END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total FROM r
), late AS (
  SELECT dia_carga, fecha, region, count(*) AS filas_tardias, CAST(sum(total) AS DECIMAL(38,2)) AS importe_tardio
  FROM t WHERE dia_carga - fecha > 2 GROUP BY ALL
)
SELECT l.dia_carga, l.fecha, l.region, l.filas_tardias, l.importe_tardio, count(*) AS ventas,
       CAST(sum(t.total) AS DECIMAL(38,2)) AS total_ventas
FROM late l JOIN t ON t.fecha = l.fecha AND t.region IS NOT DISTINCT FROM l.region AND t.dia_carga <= l.dia_carga
GROUP BY ALL
