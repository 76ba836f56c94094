WITH r AS (
  SELECT DISTINCT id_venta, fecha, region, categoria, producto, cantidad, precio_unitario,
         descuento_pct, vendedor, _cargado_at
  FROM ventas_stage
), w AS (
  SELECT *, row_number() OVER (
    PARTITION BY id_venta
    ORDER BY _cargado_at DESC, fecha DESC NULLS LAST, region DESC NULLS LAST, categoria DESC NULLS LAST,
             producto DESC NULLS LAST, cantidad DESC NULLS LAST, precio_unitario DESC NULLS LAST,
             descuento_pct DESC NULLS LAST, vendedor DESC NULLS LAST) AS rk
  FROM r
), c AS (
  SELECT *, CAST(cantidad AS HUGEINT) * CAST(precio_unitario * 100 AS HUGEINT) * (100 - CAST(descuento_pct AS HUGEINT)) AS x
  FROM w WHERE rk = 1
)
SELECT id_venta, fecha, region, categoria, producto, cantidad, precio_unitario, descuento_pct, vendedor,
       CAST(CAST(CASE WHEN x < 0 THEN -((-x + 50) // 100) ELSE (x + 50) // 100 END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total
FROM c
