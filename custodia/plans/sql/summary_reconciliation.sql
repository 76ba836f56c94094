WITH c AS (
  SELECT *,
         CAST(cantidad AS HUGEINT) * CAST(precio_unitario * 100 AS HUGEINT) * (100 - CAST(descuento_pct AS HUGEINT)) AS x
  FROM ventas_stage
), fact AS (
  SELECT *,
         CAST(CAST(CASE WHEN x < 0 THEN -((-x + 50) // 100) ELSE (x + 50) // 100 END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total
  FROM c
)
, r AS (SELECT region, count(*) AS ventas, CAST(sum(total) AS DECIMAL(38,2)) AS total_ventas FROM fact GROUP BY region),
s AS (SELECT region, count(*) AS num_ventas, sum(total) AS total_vendido FROM fact GROUP BY region, categoria, vendedor),
t AS (SELECT region, CAST(sum(num_ventas) AS BIGINT) AS num_ventas_sum, CAST(sum(total_vendido) AS DECIMAL(38,2)) AS total_vendido_sum FROM s GROUP BY region)
SELECT r.region, r.ventas, t.num_ventas_sum, r.total_ventas, t.total_vendido_sum,
       (r.ventas = t.num_ventas_sum AND r.total_ventas IS NOT DISTINCT FROM t.total_vendido_sum) AS cuadra
FROM r JOIN t ON r.region IS NOT DISTINCT FROM t.region
