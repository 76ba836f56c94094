SELECT 'id_venta' AS columna, count(*) AS filas, count(*) - count(id_venta) AS nulos, count(DISTINCT id_venta) AS distintos FROM ventas_stage
UNION ALL SELECT 'fecha', count(*), count(*) - count(fecha), count(DISTINCT fecha) FROM ventas_stage
UNION ALL SELECT 'region', count(*), count(*) - count(region), count(DISTINCT region) FROM ventas_stage
UNION ALL SELECT 'categoria', count(*), count(*) - count(categoria), count(DISTINCT categoria) FROM ventas_stage
UNION ALL SELECT 'producto', count(*), count(*) - count(producto), count(DISTINCT producto) FROM ventas_stage
UNION ALL SELECT 'cantidad', count(*), count(*) - count(cantidad), count(DISTINCT cantidad) FROM ventas_stage
UNION ALL SELECT 'precio_unitario', count(*), count(*) - count(precio_unitario), count(DISTINCT precio_unitario) FROM ventas_stage
UNION ALL SELECT 'descuento_pct', count(*), count(*) - count(descuento_pct), count(DISTINCT descuento_pct) FROM ventas_stage
UNION ALL SELECT 'vendedor', count(*), count(*) - count(vendedor), count(DISTINCT vendedor) FROM ventas_stage
UNION ALL SELECT '_archivo', count(*), count(*) - count(_archivo), count(DISTINCT _archivo) FROM ventas_stage
UNION ALL SELECT '_cargado_at', count(*), count(*) - count(_cargado_at), count(DISTINCT _cargado_at) FROM ventas_stage
