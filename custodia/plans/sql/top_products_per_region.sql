WITH c AS (
  SELECT *,
         CAST(cantidad AS HUGEINT) * CAST(precio_unitario * 100 AS HUGEINT) * (100 - CAST(descuento_pct AS HUGEINT)) AS x
  FROM ventas_stage
), fact AS (
  SELECT *,
         CAST(CAST(CASE WHEN x < 0 THEN -((-x + 50) // 100) ELSE (x + 50) // 100 END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total
  FROM c
)
, p AS (
  SELECT region, producto, CAST(sum(total) AS DECIMAL(38,2)) AS total_vendido, count(*) AS ventas
  FROM fact WHERE producto IS NOT NULL GROUP BY region, producto HAVING sum(total) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_vendido DESC, producto ASC) AS rk FROM p
)
SELECT region, CAST(rk AS INTEGER) AS rank, producto, total_vendido, ventas FROM ranked WHERE rk <= 3
