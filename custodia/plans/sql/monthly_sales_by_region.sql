WITH c AS (
  SELECT *,
         CAST(cantidad AS HUGEINT) * CAST(precio_unitario * 100 AS HUGEINT) * (100 - CAST(descuento_pct AS HUGEINT)) AS x
  FROM ventas_stage
), fact AS (
  SELECT *,
         CAST(CAST(CASE WHEN x < 0 THEN -((-x + 50) // 100) ELSE (x + 50) // 100 END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total
  FROM c
)
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, region, count(*) AS ventas,
       CAST(sum(total) AS DECIMAL(38,2)) AS total_ventas,
       CAST(CAST(CASE WHEN sum(total * 100) < 0 THEN -((2 * abs(CAST(sum(total * 100) AS HUGEINT)) + count(total)) // (2 * count(total))) ELSE (2 * abs(CAST(sum(total * 100) AS HUGEINT)) + count(total)) // (2 * count(total)) END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS ticket_promedio
FROM fact WHERE fecha IS NOT NULL GROUP BY 1, 2
