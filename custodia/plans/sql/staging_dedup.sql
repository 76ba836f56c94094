SELECT DISTINCT id_venta, fecha, region, categoria, producto, cantidad, precio_unitario,
       descuento_pct, vendedor, _archivo, _cargado_at
FROM ventas_stage
