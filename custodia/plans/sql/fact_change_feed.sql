WITH w AS (
  SELECT *, CAST(cantidad AS HUGEINT) * CAST(precio_unitario * 100 AS HUGEINT) * (100 - CAST(descuento_pct AS HUGEINT)) AS x,
    row_number() OVER (PARTITION BY id_venta ORDER BY _cargado_at DESC, fecha DESC NULLS LAST, region DESC NULLS LAST, categoria DESC NULLS LAST, producto DESC NULLS LAST,
             cantidad DESC NULLS LAST, precio_unitario DESC NULLS LAST, descuento_pct DESC NULLS LAST, vendedor DESC NULLS LAST) AS newest,
    row_number() OVER (PARTITION BY id_venta, _cargado_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
      ORDER BY _cargado_at DESC, fecha DESC NULLS LAST, region DESC NULLS LAST, categoria DESC NULLS LAST, producto DESC NULLS LAST,
             cantidad DESC NULLS LAST, precio_unitario DESC NULLS LAST, descuento_pct DESC NULLS LAST, vendedor DESC NULLS LAST) AS newest_of_part
  FROM ventas_stage WHERE _cargado_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
), old AS (
  SELECT * FROM w WHERE newest_of_part = 1 AND _cargado_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT CASE WHEN old.id_venta IS NULL THEN 'insert' ELSE 'update' END AS cambio,
       n.id_venta, n.fecha, n.region, n.categoria, n.producto, n.cantidad, n.precio_unitario, n.descuento_pct, n.vendedor,
       CAST(CAST(CASE WHEN n.x < 0 THEN -((-n.x + 50) // 100) ELSE (n.x + 50) // 100 END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total
FROM w n LEFT JOIN old ON old.id_venta = n.id_venta
WHERE n.newest = 1 AND (old.id_venta IS NULL
  OR old.fecha IS DISTINCT FROM n.fecha OR old.region IS DISTINCT FROM n.region
  OR old.categoria IS DISTINCT FROM n.categoria OR old.producto IS DISTINCT FROM n.producto
  OR old.cantidad IS DISTINCT FROM n.cantidad OR old.precio_unitario IS DISTINCT FROM n.precio_unitario
  OR old.descuento_pct IS DISTINCT FROM n.descuento_pct OR old.vendedor IS DISTINCT FROM n.vendedor)
