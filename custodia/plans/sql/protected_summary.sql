WITH c AS (
  SELECT *,
         CAST(cantidad AS HUGEINT) * CAST(precio_unitario * 100 AS HUGEINT) * (100 - CAST(descuento_pct AS HUGEINT)) AS x
  FROM ventas_stage
), l0 AS (
  SELECT id_venta, region, categoria, vendedor,
         CASE WHEN x < 0 THEN -((-x + 50) // 100) ELSE (x + 50) // 100 END AS cents
  FROM c
), s0 AS (SELECT *, count(DISTINCT id_venta) OVER (PARTITION BY region, categoria, vendedor) AS sales FROM l0),
s1 AS (SELECT * EXCLUDE sales, count(DISTINCT id_venta) OVER (PARTITION BY region, categoria) AS sales FROM s0 WHERE sales < 10),
s2 AS (SELECT * EXCLUDE sales, count(DISTINCT id_venta) OVER (PARTITION BY region) AS sales FROM s1 WHERE sales < 10),
s3 AS (SELECT * EXCLUDE sales, count(DISTINCT id_venta) OVER () AS sales FROM s2 WHERE sales < 10),
shown AS (
  SELECT 0 AS nivel, region, categoria, vendedor, cents FROM s0 WHERE sales >= 10
  UNION ALL SELECT 1, region, categoria, NULL, cents FROM s1 WHERE sales >= 10
  UNION ALL SELECT 2, region, NULL, NULL, cents FROM s2 WHERE sales >= 10
  UNION ALL SELECT 3, NULL, NULL, NULL, cents FROM s3 WHERE sales >= 10
)
SELECT nivel, region, categoria, vendedor, count(*) AS num_ventas,
       CAST(CAST(sum(cents) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS total_vendido,
       CAST(CAST(CASE WHEN sum(cents) < 0 THEN -((2 * abs(CAST(sum(cents) AS HUGEINT)) + count(cents)) // (2 * count(cents)))
                      ELSE (2 * CAST(sum(cents) AS HUGEINT) + count(cents)) // (2 * count(cents)) END AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS ticket_promedio
FROM shown GROUP BY nivel, region, categoria, vendedor
