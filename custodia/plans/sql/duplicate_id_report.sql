WITH d AS (
  SELECT id_venta, fecha, region, categoria, producto, cantidad, precio_unitario, descuento_pct,
         vendedor, _archivo, _cargado_at, count(*) AS n
  FROM ventas_stage
  GROUP BY id_venta, fecha, region, categoria, producto, cantidad, precio_unitario, descuento_pct,
           vendedor, _archivo, _cargado_at
)
SELECT id_venta, CAST(sum(n) AS BIGINT) AS filas, count(*) AS versiones,
       min(_cargado_at) AS first_cargado_at, max(_cargado_at) AS last_cargado_at
FROM d GROUP BY id_venta HAVING sum(n) > 1
