WITH s AS (
  SELECT l_orderkey * 10 + l_linenumber AS id_venta, CAST(l_shipdate AS DATE) AS fecha, r_name AS region,
         p_type AS categoria, p_name AS producto, CAST(l_quantity AS BIGINT) AS cantidad,
         CAST(p_retailprice AS DECIMAL(18,2)) AS precio_unitario, CAST(round(l_discount * 100) AS BIGINT) AS descuento_pct,
         s_name AS vendedor
  FROM lineitem JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey
       JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
), c AS (
  SELECT *, CAST(cantidad AS HUGEINT) * CAST(precio_unitario * 100 AS HUGEINT) * (100 - CAST(descuento_pct AS HUGEINT)) AS x FROM s
), fact AS (
  SELECT *, CAST(CAST(CASE WHEN x < 0 THEN -((-x + 50) // 100) ELSE (x + 50) // 100 END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total FROM c
)
SELECT region, count(*) AS ventas, CAST(sum(total) AS DECIMAL(38,2)) AS total_ventas
FROM fact GROUP BY region ORDER BY region
